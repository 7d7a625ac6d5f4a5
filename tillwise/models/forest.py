"""A deterministic binary classifier built on MLlib's random forest."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from operator import and_

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import files, schemas
from tillwise.errors import MissingResultError
from tillwise.functions.numbers import as_double, allocate_proportionally
from tillwise.plans.materialize import checkpoint, create_small_df
from tillwise.settings import DEFAULTS, Settings
from tillwise.sources.versions import current_version, releasing

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30

_ROWS_PER_TASK = 10_000
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its feature names. `model` is None without training data."""

    spark: SparkSession
    features: tuple[str, ...]
    model: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        key_col: str,
        settings: Settings = DEFAULTS,
    ) -> "Forest":
        """Train bootstrapped Gini trees on a materialized DataFrame.

        Rows with a null feature or label are dropped. Unpruned trees grow with the training set,
        so it is capped at `settings.max_training_rows` using a stratified sample based on a hash
        of `key_col`, which must be unique.
        """
        valid_df = df.dropna(subset=[*features, label_col])
        class_sizes = dict(valid_df.groupBy(label_col).count().collect())
        if not class_sizes:
            return cls(df.sparkSession, tuple(features), None)
        sample_size = min(sum(class_sizes.values()), settings.max_training_rows)
        key_hash = F.xxhash64(key_col, F.lit(settings.seed))
        class_samples = [
            valid_df.where(F.col(label_col) == label)
            .orderBy(key_hash, key_col)
            .limit(count)
            for label, count in allocate_proportionally(
                class_sizes, sample_size
            ).items()
        ]
        # MLlib's bootstrap depends on partitioning and row order, so make both deterministic.
        train_df = (
            reduce(DataFrame.union, class_samples)
            .repartition(math.ceil(sample_size / _ROWS_PER_TASK), key_col)
            .sortWithinPartitions(key_col)
            .select(
                _assemble_features(features).alias("_features"),
                as_double(label_col).alias("label", metadata=_BINARY_LABEL_METADATA),
            )
        )
        classifier = RandomForestClassifier(
            featuresCol="_features",
            probabilityCol="_votes",
            numTrees=settings.trees,
            maxDepth=MAX_DEPTH,
            seed=settings.seed,
            cacheNodeIds=True,
            checkpointInterval=-1,
        )
        model = (
            classifier.fit(checkpoint(train_df))
            .setPredictionCol("")
            .setRawPredictionCol("")
        )
        return cls(df.sparkSession, tuple(features), model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load the latest fully written version of the model."""
        version_path = current_version(spark, path, "forest")
        if version_path is None:
            raise MissingResultError("forest", path, "churn")
        metadata = files.read_json(spark, f"{version_path}/features.json")
        model_path = f"{version_path}/trees"
        model = (
            RandomForestClassificationModel.load(model_path)
            if metadata["fitted"]
            else None
        )
        return cls(spark, tuple(metadata["features"]), model)

    def save(self, path: str) -> None:
        """Save the model and its feature names, replacing any previous version."""
        with releasing(self.spark, path) as release:
            version_path = release.new_version("forest")
            metadata = {"features": self.features, "fitted": self.model is not None}
            files.write_json(self.spark, f"{version_path}/features.json", metadata)
            if self.model:
                self.model.save(f"{version_path}/trees")

    def predict(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the probability of class 1 without a shuffle; null if any feature is null.

        A forest fitted without training data predicts 0.
        """
        schemas.require_columns(df, self.features, "the rows to score")
        is_complete = reduce(and_, map(F.isnotnull, self.features))
        if self.model is None:
            return df.withColumn(output_col, F.when(is_complete, 0.0))
        # Sort for CPU cache locality: similar rows follow the same tree branches.
        df = df if df.isStreaming else df.sortWithinPartitions(*self.features)
        scored = self.model.transform(
            df.withColumn("_features", _assemble_features(self.features))
        )
        probability = F.when(is_complete, vector_to_array("_votes")[1])
        return scored.withColumn(output_col, probability).drop("_features", "_votes")

    def importances(self) -> DataFrame:
        """Rank features by normalised impurity decrease, averaged over the trees that split."""
        scores = self.model.featureImportances.toArray() if self.model else repeat(0.0)
        ranked = sorted(
            zip(self.features, scores), key=lambda pair: (-pair[1], pair[0])
        )
        rows = [(*pair, rank) for rank, pair in enumerate(ranked, start=1)]
        return create_small_df(self.spark, rows, schemas.IMPORTANCE)


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(
        F.array(*[F.zeroifnull(as_double(name)) for name in features])
    )
