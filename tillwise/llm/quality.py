"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each n-gram indicator is scaled by its log-count ratio between good and bad texts. A linear model
with hinge loss is fitted to these features by dual coordinate descent (Hsieh et al., 2008): each
task optimizes its own blocks of examples, and a line search on the dual combines their updates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import files
from tillwise.llm.arrays import Ragged, pack_by_shard, flatten_column, chunk_by_weight
from tillwise.llm.ngram_features import NUM_FEATURES, ngram_features
from tillwise.llm.tables import stored, sum_column, write_parquet
from tillwise.llm.text import iter_text_chunks
from tillwise.plans.joins import join_lookup

# One in this many labelled texts is held out to calibrate margins into probabilities.
_CALIBRATION_ONE_IN = 5
# Prior slope and intercept for calibration, and the regularization strength towards that prior.
_PRIOR_CALIBRATION = (3.0, 1.0)
_PRIOR_WEIGHT = 0.5
_COUNT_SHARDS = 64
_FEATURES_PER_BLOCK = 1 << 22
_EPOCHS_PER_PASS = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_rows: Maximum number of labelled texts, sampled by hash, for the linear model and its
            calibration, even if many share an id. Does not limit the n-gram counts.
        cost: Weight of the hinge loss relative to the L2 penalty (the SVM's C parameter).
        smoothing: Additive smoothing for the n-gram counts of both classes.
        max_passes: Maximum number of coordinate descent passes over the examples.
        tolerance: Training stops once a pass raises the dual objective by less than this fraction.
        seed: Random seed for sampling and the coordinate descent order.
    """

    max_rows: int = 40_000
    cost: float = 1.0
    smoothing: float = 1.0
    max_passes: int = 20
    tolerance: float = 0.01
    seed: int = 42

    def __post_init__(self):
        if min(self.max_rows, self.cost, self.smoothing, self.max_passes) <= 0:
            raise ValueError(
                "max_rows, cost, smoothing and max_passes must be positive"
            )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size is fixed by the number of hashed features.

    Attributes:
        ratios: Log-count ratio of each feature.
        weights: Coefficients for the scaled, normalized features, followed by the bias.
        calibration: Slope and intercept that convert a margin to log odds.
    """

    ratios: np.ndarray
    weights: np.ndarray
    calibration: tuple[float, float] = _PRIOR_CALIBRATION

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "QualityModel":
        """Train a model on the labelled documents.

        Null ids and labels that are null, conflicting, or not 0 or 1 are ignored. If only one class
        is present, the model always predicts that class. With no labels, it always predicts good.

        Args:
            documents: Materialized DataFrame with `doc_id` and `text`.
            labels: Rows of `doc_id` and `quality`, which is 1 for good texts and 0 for bad.
            config: Training hyperparameters.
        """
        sample_hash = F.xxhash64("doc_id", F.lit(config.seed))
        valid_labels = stored(
            labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg(2 * F.col("quality") - 1).alias("sign"))
            .where(F.abs("sign") == 1)
            .withColumn("example", sample_hash)
            .withColumn(
                "calibrates", F.pmod("example", F.lit(_CALIBRATION_ONE_IN)) == 0
            )
        )
        texts = documents.select("doc_id", "text")
        ratios = _log_count_ratios(
            join_lookup(texts, valid_labels.where("not calibrates"), "doc_id"), config
        )
        sampled_labels = stored(valid_labels.orderBy("example").limit(config.max_rows))
        examples = _examples(
            join_lookup(texts, sampled_labels, "doc_id"), config.max_rows
        )
        model = cls(
            ratios, _fit_svm_dual(examples.where("not calibrates"), ratios, config)
        )
        return replace(
            model, calibration=_calibrate(model, examples.where("calibrates"))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Read a model written by `save`."""
        metadata = files.read_json(spark, f"{folder}/model.json")
        features = spark.read.parquet(f"{folder}/features").toArrow()
        indices = features["slot"].to_numpy()
        ratios = np.zeros(NUM_FEATURES, np.float32)
        weights = np.zeros(NUM_FEATURES)
        ratios[indices], weights[indices] = (
            features["ratio"].to_numpy(),
            features["weight"].to_numpy(),
        )
        return cls(
            ratios, np.append(weights, metadata["bias"]), tuple(metadata["calibration"])
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so that future texts can be scored consistently.

        The metadata is written last, so an incomplete save cannot be loaded.
        """
        indices = np.flatnonzero(self.ratios)
        features = {
            "slot": indices,
            "ratio": self.ratios[indices],
            "weight": self.weights[indices],
        }
        write_parquet(spark.createDataFrame(pa.table(features)), f"{folder}/features")
        metadata = {"bias": float(self.weights[-1]), "calibration": self.calibration}
        files.write_json(spark, f"{folder}/model.json", metadata)

    def score(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add `score` (probability that `text` is good) and `predicted` (1 if >= `threshold`).

        The score depends only on the full text. Null text is scored like text without words.
        All rows, including duplicates, and all other columns are preserved. Empty input produces
        empty output.
        """
        scored = documents.withColumn(
            "score", self._probability(documents.sparkSession)
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving the columns unchanged."""
        return documents.where(self._probability(documents.sparkSession) >= threshold)

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast((self.ratios, self.weights))
        slope, intercept = self.calibration

        @F.arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for _, chunk in iter_text_chunks(texts):
                    margins = _compute_margins(
                        ngram_features(chunk), *broadcast_model.value
                    )
                    yield pa.array(_sigmoid(slope * margins + intercept))

        return predict_probability("text")


def _log_count_ratios(labelled: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Compute each feature's log-count ratio from its document frequency in good and bad texts.

    Features seen in fewer than two texts get a ratio of 0, since they could only memorize a label.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for batch in batches:
            is_good = batch["sign"].to_numpy() > 0
            for rows, chunk in iter_text_chunks(batch["text"]):
                features = ngram_features(chunk)
                np.add.at(
                    counts,
                    2 * features.values + is_good[rows].repeat(features.lengths),
                    1,
                )
        indices = np.flatnonzero(counts).astype(np.int32)
        yield pack_by_shard(
            indices % _COUNT_SHARDS, slots=indices, counts=counts[indices]
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for batch in batches:
            np.add.at(
                counts, flatten_column(batch, "slots"), flatten_column(batch, "counts")
            )
        indices = np.flatnonzero(counts).astype(np.int32)
        yield pack_by_shard(
            indices % _COUNT_SHARDS, slots=indices, counts=counts[indices]
        )

    schema = "shard long, slots array<int>, counts array<long>"
    partial_counts = labelled.select("sign", "text").mapInArrow(count_features, schema)
    merged_counts = (
        partial_counts.groupBy("shard").applyInArrow(merge_counts, schema).toArrow()
    )
    counts = np.zeros((NUM_FEATURES, 2))
    counts.flat[flatten_column(merged_counts, "slots")] = flatten_column(
        merged_counts, "counts"
    )
    # Smoothing is proportional to each class's total count, so it shrinks every ratio towards 0.
    class_proportions = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    log_bad, log_good = np.log(counts / class_proportions + 2 * config.smoothing).T
    return np.where(counts.sum(axis=1) > 1, log_good - log_bad, 0).astype(np.float32)


def _examples(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Materialize features for at most `max_rows` sampled texts in roughly equal partitions."""

    @F.arrow_udf("array<int>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, chunk in iter_text_chunks(texts):
                yield ngram_features(chunk).to_arrow()

    featurized = stored(
        labelled.select(
            "example", "sign", "calibrates", extract_features("text").alias("features")
        )
    )
    # Rows with the same id but different features are separate examples, so limiting the
    # number of sampled ids does not limit the number of examples.
    examples = featurized.withColumn("example", F.xxhash64("example", "features"))
    if featurized.count() > max_rows:
        sampled_ids = stored(
            examples.select("example").distinct().orderBy("example").limit(max_rows)
        )
        examples = stored(
            join_lookup(examples, sampled_ids, "example").dropDuplicates(["example"])
        )
    num_partitions = max(
        1, math.ceil(sum_column(examples, F.size("features")) / _FEATURES_PER_BLOCK)
    )
    deduplicated = examples.repartition(num_partitions, "example").dropDuplicates(
        ["example"]
    )
    return stored(deduplicated.sortWithinPartitions("example"))


def _normalize_features(features: Ragged, ratios: np.ndarray) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalized per text."""
    values = ratios[features.values]
    norms = np.sqrt(Ragged(values * values, features.offsets).sums())
    return values / np.where(norms > 0, norms, 1).repeat(features.lengths)


def _compute_margins(
    features: Ragged, ratios: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    products = _normalize_features(features, ratios) * weights[features.values]
    return Ragged(products, features.offsets).sums() + weights[-1]


def _fit_svm_dual(
    examples: DataFrame, ratios: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Maximize the SVM dual objective and return the corresponding primal weights."""
    sc = examples.sparkSession.sparkContext
    example_ids = np.sort(examples.select("example").toArrow()["example"].to_numpy())
    constants = sc.broadcast((example_ids, ratios))
    duals = np.zeros(len(example_ids))
    weights = np.zeros(NUM_FEATURES + 1)
    for _ in range(config.max_passes):
        state = sc.broadcast((duals, weights))
        updates = _compute_block_updates(examples, constants, state, config)
        state.destroy()
        dual_step = np.bincount(
            flatten_column(updates, "rows"),
            flatten_column(updates, "duals"),
            len(duals),
        )
        weight_step = np.bincount(
            flatten_column(updates, "slots"),
            flatten_column(updates, "weights"),
            len(weights),
        )
        slope = dual_step.sum() - weights @ weight_step
        curvature = weight_step @ weight_step
        if slope <= 0:
            break
        step_size = 1.0 if curvature <= slope else slope / curvature
        duals = duals + step_size * dual_step
        weights = weights + step_size * weight_step
        gain = step_size * slope - step_size**2 * curvature / 2
        if gain < config.tolerance * (duals.sum() - weights @ weights / 2):
            break
    return weights


def _compute_block_updates(
    examples: DataFrame, constants: Broadcast, state: Broadcast, config: TrainingConfig
) -> pa.Table:
    """Run coordinate descent on each block independently and return the dual and weight deltas."""

    def optimize_block(block: pa.RecordBatch) -> pa.RecordBatch:
        (example_ids, ratios), (all_duals, initial_weights) = (
            constants.value,
            state.value,
        )
        rows = example_ids.searchsorted(block["example"].to_numpy())
        features = Ragged.from_arrow(block["features"])
        signs = block["sign"].to_pylist()
        feature_indices = np.split(features.values, features.offsets[1:-1])
        vectors = np.split(
            _normalize_features(features, ratios), features.offsets[1:-1]
        )
        duals = all_duals[rows]
        weights = initial_weights.copy()
        rng = np.random.default_rng([config.seed, np.count_nonzero(all_duals)])
        for _ in range(_EPOCHS_PER_PASS):
            for row in rng.permutation(len(rows)).tolist():
                indices = feature_indices[row]
                vector = vectors[row]
                sign = signs[row]
                gradient = 1 - sign * (weights.take(indices) @ vector + weights[-1])
                # Including the bias term, an example has a squared norm of at most 2.
                delta = min(max(duals[row] + gradient / 2, 0), config.cost) - duals[row]
                if delta:
                    duals[row] += delta
                    weights[indices] += delta * sign * vector
                    weights[-1] += delta * sign
        indices = np.flatnonzero(weights != initial_weights).astype(np.int32)
        updates = {
            "rows": rows,
            "duals": duals - all_duals[rows],
            "slots": indices,
            "weights": (weights - initial_weights)[indices].astype(np.float32),
        }
        return pa.RecordBatch.from_pylist([updates])

    schema = (
        "rows array<long>, duals array<double>, slots array<int>, weights array<float>"
    )
    return examples.mapInArrow(
        lambda blocks: map(optimize_block, blocks), schema
    ).toArrow()


def _calibrate(model: QualityModel, examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic curve to the margins of held-out examples (Platt, 1999)."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights)
    )

    @F.arrow_udf("double")
    def predict_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in batches:
            for rows in chunk_by_weight(
                features.value_lengths().to_numpy() + 1, NUM_FEATURES
            ):
                yield pa.array(
                    _compute_margins(
                        Ragged.from_arrow(features[rows]), *broadcast_model.value
                    )
                )

    predictions = examples.select(
        "sign", predict_margin("features").alias("margin")
    ).toArrow()
    inputs = np.column_stack(
        [predictions["margin"].to_numpy(), np.ones(len(predictions))]
    )
    is_good = predictions["sign"].to_numpy() > 0
    prior = np.array(_PRIOR_CALIBRATION)
    # Using an upper bound on the Hessian guarantees that every step improves the objective.
    inverse_hessian_bound = np.linalg.inv(
        inputs.T @ inputs / 4 + _PRIOR_WEIGHT * np.eye(2)
    )
    coefficients = prior.copy()
    for _ in range(1000):
        residuals = is_good - _sigmoid(inputs @ coefficients)
        coefficients += inverse_hessian_bound @ (
            inputs.T @ residuals - _PRIOR_WEIGHT * (coefficients - prior)
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
