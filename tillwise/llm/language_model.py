"""Text scoring with a hierarchical Pitman-Yor language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it, and a dish is a predicted word. Each table sends a customer to the shared
parent (unigram) restaurant, whose base distribution is uniform over the vocabulary plus one unknown
word. Gibbs sweeps resample both levels, and a token's probability is its predictive probability
averaged over the final sweeps.

No words or bigrams are pruned. They stay in Spark, partitioned into the blocks of a `WordGrid`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import files
from tillwise.llm.arrays import (
    pack_by_shard,
    flatten_column,
    rebatch_arrays,
    chunk_by_weight,
    run_start_mask,
)
from tillwise.llm.gibbs import SamplerConfig, sample_predictions
from tillwise.llm.tables import (
    document_key,
    temp_column_name,
    stored,
    sum_column,
    write_parquet,
)
from tillwise.llm.word_grid import (
    END,
    TOKENS_PER_BLOCK,
    WordGrid,
    merge_counts,
    estimate_tokens,
    encode_bigram_keys,
    pack_row,
    stacked,
    process_shards,
    unpack_column,
    iter_bigram_hashes,
)

_TOKENS_AT_ONCE = 1 << 20
_LOOKUPS_AT_ONCE = 1 << 17
# Shuffle tokens to their blocks in this many waves, so only a fraction is on disk at a time.
_WAVES = 3
_SUMS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_POSTING = {"contexts": "long", "dishes": "long", "documents": "long"}
_PARTIAL = {"document": "long", "ends": "long", **_SUMS}


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted hierarchical Pitman-Yor bigram model.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended.

    Attributes:
        grid: Partitioning scheme for words and bigrams.
        words: Per-shard `words` and their `counts`, plus, per word and sample, `backoffs` (the
            context's backoff weight) and `unigrams` (the word's unigram probability).
        pairs: Per-block token count (`tokens`), bigrams seen once (`singles`), other bigrams
            (`pairs`), and their mean discounted counts (`weights`).
        unknown: Unigram probability of an out-of-vocabulary word in each sample.
        single_weight: Weight of a bigram seen once.
        train_tokens: Number of training tokens.
        vocabulary_size: Number of distinct training tokens.
    """

    grid: WordGrid
    words: DataFrame
    pairs: DataFrame
    unknown: tuple[float, ...]
    single_weight: float
    train_tokens: int
    vocabulary_size: int

    @classmethod
    def fit(
        cls, documents: DataFrame, sampler_config: SamplerConfig = SamplerConfig()
    ) -> "PitmanYorModel":
        """Train on the full `text` of every row of a materialised DataFrame, including duplicates.

        Null text is treated as empty. With no training rows, every token is out of vocabulary.
        """
        texts = documents.select("text")
        grid = WordGrid.for_tokens(estimate_tokens(texts))
        vocabulary = stored(_count_words(texts, grid))
        vocabulary_size = sum_column(vocabulary, "size")
        train_tokens = sum_column(vocabulary, "tokens")
        bigram_counts = stored(_count_bigrams(texts, vocabulary, grid))
        words, weights, unknown = sample_predictions(
            vocabulary, bigram_counts, grid, sampler_config
        )
        pairs = stacked(bigram_counts.drop("counts"), weights)
        return cls(
            grid,
            words,
            pairs,
            unknown,
            1 - sampler_config.contexts.discount,
            train_tokens,
            vocabulary_size,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PitmanYorModel":
        """Load a model written by `save`. Its tables are re-read from `folder` when scoring."""
        metadata = files.read_json(spark, f"{folder}/model.json")
        words, pairs = (
            spark.read.parquet(f"{folder}/{name}") for name in ("words", "pairs")
        )
        return cls(
            WordGrid(metadata.pop("side")),
            words,
            pairs,
            tuple(metadata.pop("unknown")),
            **metadata,
        )

    def save(self, folder: str) -> None:
        """Save the model to a new folder for use by other Spark applications.

        The metadata is written last, so an interrupted save cannot be loaded.
        """
        write_parquet(self.words, f"{folder}/words")
        write_parquet(self.pairs, f"{folder}/pairs")
        metadata = {
            "side": self.grid.side,
            "unknown": list(map(float, self.unknown)),
            "single_weight": self.single_weight,
            "train_tokens": self.train_tokens,
            "vocabulary_size": self.vocabulary_size,
        }
        files.write_json(self.words.sparkSession, f"{folder}/model.json", metadata)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full `text` of each row of a materialised DataFrame with a `doc_id` column.

        Null or blank text is scored as just the end token. IDs may be null. All rows, including
        duplicates, and all other columns are preserved; empty input returns an empty DataFrame.

        Returns:
            The input rows with `n_tokens`, `n_known` (tokens seen in training), `score` (the text's
            log10 probability), `perplexity`, and `base_score` (the log10 probability under a
            unigram baseline with add-0.5 smoothing).
        """
        texts = documents.select(document_key().alias("document"), "text")
        salt_counts = self._lanes(estimate_tokens(texts))
        partial_scores = stacked(
            *[
                stored(self._score_wave(texts, salt_counts, wave))
                for wave in range(_WAVES)
            ]
        )
        # Duplicate rows share a key, so divide by the number of end tokens (one per row).
        agg_exprs = [
            (F.sum(name) / F.sum("ends")).cast(dtype).alias(name)
            for name, dtype in _SUMS.items()
        ]
        key_col = temp_column_name()
        scores_col = temp_column_name()
        scores = stored(
            partial_scores.groupBy(F.col("document").alias(key_col)).agg(
                F.struct(*agg_exprs).alias(scores_col)
            )
        )
        scored = documents.withColumn(key_col, document_key()).join(scores, key_col)
        return (
            scored.withColumns({name: F.col(scores_col)[name] for name in _SUMS})
            .withColumn(
                "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
            )
            .drop(key_col, scores_col)
        )

    def block_tables(self) -> DataFrame:
        """Return the lookup tables for scoring bigrams, as a few rows per block (`shard`)."""
        context_cols = ["words", "shares", "backoffs"]
        dish_cols = ["words", "counts", "unigrams"]
        return stacked(
            self.grid.to_blocks(self.words, context_cols, dish_cols),
            self.pairs.drop("tokens"),
        )

    def _lanes(self, tokens: int) -> np.ndarray:
        """Return the number of salt buckets per block, to avoid skew from frequent bigrams."""
        block_stats = self.pairs.select("shard", "tokens").dropna().toArrow()
        token_counts = np.bincount(
            block_stats["shard"].to_numpy(),
            block_stats["tokens"].to_numpy(),
            self.grid.side**2,
        )
        expected_tokens = tokens * (token_counts + 1) / (token_counts + 1).sum()
        return (
            np.ceil(expected_tokens / (2 * TOKENS_PER_BLOCK)).astype(np.int64).clip(1)
        )

    def _score_wave(
        self, texts: DataFrame, salt_counts: np.ndarray, wave: int
    ) -> DataFrame:
        """Compute per-document partial sums for the tokens in one wave's blocks."""
        grid = self.grid
        n_blocks = self.grid.side**2
        n_reducers = int(2 * salt_counts.sum())
        # Small enough to broadcast: one value per block, i.e. per `TOKENS_PER_BLOCK` training tokens.
        salt_counts_bc = texts.sparkSession.sparkContext.broadcast(salt_counts)
        base_mass = self.train_tokens + 0.5 * (self.vocabulary_size + 1)
        model_params = (self.unknown, self.single_weight, base_mass)

        def iter_wave_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                documents = batch["document"].to_numpy()
                for contexts, dishes, rows in iter_bigram_hashes(batch["text"]):
                    block_ids = grid.block_of(contexts, dishes)
                    wave_idx = np.flatnonzero(block_ids % _WAVES == wave)
                    yield block_ids[wave_idx], contexts[wave_idx], dishes[
                        wave_idx
                    ], documents[rows[wave_idx]]

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_ids, contexts, dishes, documents in rebatch_arrays(
                iter_wave_tokens(batches), _TOKENS_AT_ONCE
            ):
                shards = block_ids + n_blocks * (
                    documents % salt_counts_bc.value[block_ids]
                )
                yield pack_by_shard(
                    shards, contexts=contexts, dishes=dishes, documents=documents
                )

        @F.arrow_udf("long")
        def get_last_salted_shard(shards: pa.Array) -> pa.Array:
            block_ids = shards.to_numpy()
            return pa.array(
                block_ids + n_blocks * (salt_counts_bc.value[block_ids] - 1)
            )

        def score_shard(
            _: int, tables: pa.Table, batches: Iterator
        ) -> Iterator[pa.RecordBatch]:
            block = _ModelBlock(tables, *model_params)
            chunk_sums = (
                block.sums(*[flatten_column(batch[rows], name) for name in _POSTING])
                for batch in batches
                for rows in chunk_by_weight(
                    batch["dishes"].value_lengths().to_numpy(), _LOOKUPS_AT_ONCE
                )
            )
            for chunk in rebatch_arrays(chunk_sums, _TOKENS_AT_ONCE // 2):
                yield pack_by_shard(chunk[0] % n_reducers, **dict(zip(_PARTIAL, chunk)))

        def sum_by_document(rows: pa.Table) -> pa.Table:
            key_col, *value_cols = _PARTIAL
            flattened = pa.table(
                {name: flatten_column(rows, name) for name in _PARTIAL}
            )
            sums = flattened.group_by(key_col, use_threads=False).aggregate(
                [(n, "sum") for n in value_cols]
            )
            return sums.rename_columns({f"{name}_sum": name for name in value_cols})

        tables = self.block_tables().where(F.col("shard") % _WAVES == wave)
        if salt_counts.max() > 1:
            salted_shards = F.sequence(
                "shard", get_last_salted_shard("shard"), F.lit(n_blocks).cast("long")
            )
            tables = tables.withColumn("shard", F.explode(salted_shards))
        postings = texts.mapInArrow(build_postings, _packed_shard_schema(_POSTING))
        partial_scores = process_shards(
            tables, postings, score_shard, _packed_shard_schema(_PARTIAL)
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _PARTIAL.items())
        return partial_scores.groupBy("shard").applyInArrow(sum_by_document, schema)


def _packed_shard_schema(columns: dict[str, str]) -> str:
    return ", ".join(
        ["shard long", *(f"{name} array<{dtype}>" for name, dtype in columns.items())]
    )


class _ModelBlock:
    """Lookup tables for one model block. Index -1 of each array is the default for unseen keys."""

    def __init__(
        self, tables: pa.Table, unknown: tuple, single_weight: float, base_mass: float
    ):
        n_samples = len(unknown)
        singletons = unpack_column(tables, "singles")
        self.contexts = pd.Index(unpack_column(tables, "context_words"))
        self.dishes = pd.Index(unpack_column(tables, "dish_words"))
        self.pairs = pd.Index(
            np.concatenate([unpack_column(tables, "pairs"), singletons])
        )
        singleton_weights = np.full(len(singletons), single_weight, np.float32)
        self.weights = np.concatenate(
            [
                unpack_column(tables, "weights"),
                singleton_weights,
                np.zeros(1, np.float32),
            ]
        )
        self.shares = np.append(unpack_column(tables, "context_shares"), np.float32(0))
        self.counts = np.append(unpack_column(tables, "dish_counts"), 0)
        backoffs = np.append(
            unpack_column(tables, "context_backoffs"), np.ones(n_samples, np.float32)
        )
        unigrams = np.append(
            unpack_column(tables, "dish_unigrams"), np.float32(unknown)
        )
        self.backoffs = backoffs.reshape(-1, n_samples)
        self.unigrams = unigrams.reshape(-1, n_samples)
        self.log_base_mass = math.log10(base_mass)

    def sums(
        self, contexts: np.ndarray, dishes: np.ndarray, documents: np.ndarray
    ) -> tuple:
        """Score tokens and return the `_PARTIAL` columns for each run of equal document keys."""
        context_idx = self.contexts.get_indexer(contexts)
        dish_idx = self.dishes.get_indexer(dishes)
        bigram_idx = self.pairs.get_indexer(encode_bigram_keys(context_idx, dish_idx))
        discounted_probs = self.weights[bigram_idx] * self.shares[context_idx]
        backoffs = self.backoffs.take(context_idx, 0)
        unigrams = self.unigrams.take(dish_idx, 0)
        backoff_probs = (
            np.einsum("ts,ts->t", backoffs, unigrams, dtype=np.float64)
            / backoffs.shape[1]
        )
        counts = self.counts[dish_idx]
        token_metrics = {
            "ends": (dishes == END).astype(np.int64),
            "n_tokens": np.ones(len(dishes), np.int64),
            "n_known": np.sign(counts),
            "base_score": np.log10(counts + 0.5) - self.log_base_mass,
            "score": np.log10(discounted_probs + backoff_probs),
        }
        run_starts = np.flatnonzero(run_start_mask(documents))
        return documents[run_starts], *(
            np.add.reduceat(metric, run_starts) for metric in token_metrics.values()
        )


def _count_words(texts: DataFrame, grid: WordGrid) -> DataFrame:
    """Return each shard's sorted `words`, their `counts`, and its vocabulary and token totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = (
            (bigrams[1],)
            for batch in batches
            for bigrams in iter_bigram_hashes(batch["text"])
        )
        for (chunk,) in rebatch_arrays(tokens, 2 * _TOKENS_AT_ONCE):
            words, counts = np.unique(chunk, return_counts=True)
            yield pack_by_shard(words % grid.side, words=words, counts=counts)

    def merge_shard_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        words, counts = merge_counts(
            (flatten_column(batch, "words"), flatten_column(batch, "counts"))
            for batch in batches
        )
        yield pack_row(
            shard=key[0].as_py(),
            words=words,
            counts=counts,
            size=len(words),
            tokens=counts.sum(),
        )

    partial_counts = texts.mapInArrow(
        count_partition, "shard long, words array<long>, counts array<long>"
    )
    schema = "shard long, words binary, counts binary, size long, tokens long"
    return partial_counts.groupBy("shard").applyInArrow(merge_shard_counts, schema)


def _count_bigrams(
    texts: DataFrame, vocabulary: DataFrame, grid: WordGrid
) -> DataFrame:
    """Return each block's singleton bigrams, and its repeated bigrams with their `counts`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = (
            bigrams[:2]
            for batch in batches
            for bigrams in iter_bigram_hashes(batch["text"])
        )
        for chunk in rebatch_arrays(tokens, _TOKENS_AT_ONCE):
            (context_idx, contexts), (dish_idx, dishes) = map(pd.factorize, chunk)
            keys, counts = np.unique(
                encode_bigram_keys(context_idx, dish_idx), return_counts=True
            )
            contexts = contexts[keys >> 32]
            dishes = dishes[keys.astype(np.uint32)]
            block_ids = grid.block_of(contexts, dishes)
            yield pack_by_shard(
                block_ids,
                contexts=contexts,
                dishes=dishes,
                counts=counts.astype(np.int32),
            )

    def merge_block_counts(
        block_id: int, tables: pa.Table, batches: Iterator
    ) -> Iterator[pa.RecordBatch]:
        contexts, dishes = (
            pd.Index(unpack_column(tables, f"{role}_words"))
            for role in ("context", "dish")
        )

        def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            context_idx = contexts.get_indexer(flatten_column(batch, "contexts"))
            dish_idx = dishes.get_indexer(flatten_column(batch, "dishes"))
            return encode_bigram_keys(context_idx, dish_idx), flatten_column(
                batch, "counts"
            )

        keys, counts = merge_counts(
            rebatch_arrays(map(encode_batch, batches), _TOKENS_AT_ONCE)
        )
        is_singleton = counts == 1
        yield pack_row(
            shard=block_id,
            tokens=counts.sum(),
            singles=keys[is_singleton],
            pairs=keys[~is_singleton],
            counts=counts[~is_singleton],
        )

    partial_counts = texts.mapInArrow(
        count_partition,
        "shard long, contexts array<long>, dishes array<long>, counts array<int>",
    )
    schema = "shard long, tokens long, singles binary, pairs binary, counts binary"
    return process_shards(
        grid.to_blocks(vocabulary, ["words"], ["words"]),
        partial_counts,
        merge_block_counts,
        schema,
    )
