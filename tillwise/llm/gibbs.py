"""Blockwise Gibbs sampling for a two-level Pitman-Yor Chinese restaurant process.

Each sweep samples every context's new-table weight and the parent distribution, resamples each
bigram's table count given those, and then resamples the parent's tables given the child tables. A
bigram seen once always has exactly one table, so only repeated bigrams are resampled. Every draw
is seeded by its sweep and grid position, so task retries are deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.seating import PitmanYorPrior
from tillwise.llm.tables import stored, sum_column
from tillwise.llm.word_grid import (
    WordGrid,
    pack_row,
    stacked,
    process_shards,
    unpack_column,
)

_OPENNESS, _PARENT_DISHES, _PAIR_TABLES, _PARENT_OPENNESS, _PARENT_TABLES = range(5)
_SEATING_SCHEMA = (
    "shard long, tables binary, mass binary, parent_customers long, parent_tables long"
)


@dataclass(frozen=True)
class SamplerConfig:
    """Priors and chain length for the Gibbs sampler.

    Attributes:
        contexts: Prior for each context's distribution.
        parent: Prior for the parent distribution shared by all contexts.
        burn_in: Sweeps before the first sample. Each resamples whole seatings, so few are needed.
        samples: Sweeps after burn-in, whose predictions are averaged.
        seed: Random seed for all draws.
    """

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.8, strength=10.0)
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.7, strength=1.0)
    burn_in: int = 3
    samples: int = 4
    seed: int = 42

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "burn_in must not be negative, and samples must be at least 1"
            )

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a deterministic random generator for the given sampling step and position."""
        return np.random.default_rng([self.seed, *stream_key])


@dataclass(frozen=True)
class _ParentTotals:
    """Aggregate counts for the shared parent restaurant."""

    prior: PitmanYorPrior
    dishes: int
    customers: int
    tables: int

    def probability(self, word_mass: np.ndarray | float) -> np.ndarray:
        """Return the parent probability of words whose tables have the given mass."""
        base_mass = self.prior.parent_mass(self.tables) / self.dishes
        return (word_mass + base_mass) / (self.prior.strength + self.customers)


def sample_predictions(
    vocabulary: DataFrame, blocks: DataFrame, grid: WordGrid, config: SamplerConfig
) -> tuple[DataFrame, DataFrame, tuple[float, ...]]:
    """Run the chain and return a `PitmanYorModel`'s `words`, bigram `weights` and `unknown`."""
    vocab_size = sum_column(vocabulary, "size") + 1

    def collect_parent_totals(seating: DataFrame) -> _ParentTotals:
        sums = seating.agg(F.sum("parent_customers"), F.sum("parent_tables")).first()
        return _ParentTotals(config.parent, vocab_size, sums[0] or 0, sums[1] or 0)

    seating = stored(_init_seating(vocabulary, config))
    parent = collect_parent_totals(seating)
    samples = []
    for sweep in range(config.burn_in + config.samples):
        bigrams = stored(
            _resample_bigram_tables(blocks, seating, parent, grid, config, sweep)
        )
        seating = stored(
            _resample_parent_tables(vocabulary, bigrams, parent, grid, config, sweep)
        )
        parent = collect_parent_totals(seating)
        samples.append((bigrams, seating, parent))
    bigram_samples, seating_samples, parents = zip(*samples[config.burn_in :])
    return (
        stored(
            _compute_word_factors(vocabulary, seating_samples, parents, config.contexts)
        ),
        stored(_compute_bigram_weights(blocks, bigram_samples, config.contexts)),
        tuple(float(totals.probability(0.0)) for totals in parents),
    )


def _init_seating(vocabulary: DataFrame, config: SamplerConfig) -> DataFrame:
    """Initialize the seating state with table counts that follow the prior's power law.

    For each word, the state holds its number of `tables` as a context and its `mass` in the
    parent: its customer count there minus the discount on those customers' tables.
    """

    def init_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shard in enumerate(batch["shard"].to_pylist()):
                counts = unpack_column(batch[i : i + 1], "counts")
                tables = np.ceil(counts**config.contexts.discount).astype(np.int64)
                yield _build_seating_batch(
                    shard, tables, tables, np.ones_like(tables), config.parent
                )

    return vocabulary.select("shard", "counts").mapInArrow(init_shards, _SEATING_SCHEMA)


def _build_seating_batch(
    shard: int,
    tables: np.ndarray,
    customers: np.ndarray,
    parent_tables: np.ndarray,
    prior: PitmanYorPrior,
) -> pa.RecordBatch:
    return pack_row(
        shard=shard,
        tables=tables,
        mass=(customers - prior.discount * parent_tables).astype(np.float32),
        parent_customers=customers.sum(),
        parent_tables=parent_tables.sum(),
    )


def _resample_bigram_tables(
    blocks: DataFrame,
    seating: DataFrame,
    parent: _ParentTotals,
    grid: WordGrid,
    config: SamplerConfig,
    sweep: int,
) -> DataFrame:
    """Sample each bigram's `tables` and count, per word, customers who joined an existing table."""

    def resample_block(key: tuple, rows: pa.Table) -> pa.Table:
        block = key[0].as_py()
        row, column = divmod(block, grid.side)
        bigrams = unpack_column(rows, "pairs")
        customers = unpack_column(rows, "counts")
        context_idx = bigrams >> 32
        word_idx = bigrams.astype(np.uint32)
        new_table_weights = config.contexts.draw_openness(
            unpack_column(rows, "context_tables"), config.random(_OPENNESS, sweep, row)
        )
        mass = config.random(_PARENT_DISHES, sweep, column).gamma(
            unpack_column(rows, "dish_mass")
        )
        tables = config.contexts.draw_tables(
            customers,
            new_table_weights[context_idx] * parent.probability(mass[word_idx]),
            config.random(_PAIR_TABLES, sweep, block),
        )
        resampled = pack_row(
            shard=block,
            tables=tables,
            context_joined=np.bincount(context_idx, customers - tables).astype(
                np.int64
            ),
            dish_joined=np.bincount(word_idx, customers - tables).astype(np.int64),
        )
        return pa.Table.from_batches([resampled])

    block_inputs = stacked(
        blocks.select("shard", "pairs", "counts"),
        grid.to_blocks(seating, ["tables"], ["mass"]),
    )
    return block_inputs.groupBy("shard").applyInArrow(
        resample_block,
        "shard long, tables binary, context_joined binary, dish_joined binary",
    )


def _resample_parent_tables(
    vocabulary: DataFrame,
    bigrams: DataFrame,
    parent: _ParentTotals,
    grid: WordGrid,
    config: SamplerConfig,
    sweep: int,
) -> DataFrame:
    """Count each word's tables as context and as target, and resample the parent on the latter."""
    new_table_weight = parent.prior.draw_openness(
        parent.tables, config.random(_PARENT_OPENNESS, sweep)
    )

    def resample_shard(
        shard: int, words: pa.Table, batches: Iterator
    ) -> Iterator[pa.RecordBatch]:
        tables = unpack_column(words, "counts")
        customers = unpack_column(words, "counts")
        for batch in batches:
            for i in range(len(batch)):
                for counts, name in (
                    (tables, "context_joined"),
                    (customers, "dish_joined"),
                ):
                    decrements = unpack_column(batch[i : i + 1], name)
                    counts[: len(decrements)] -= decrements
        word_weights = np.full(len(customers), new_table_weight / parent.dishes)
        parent_tables = parent.prior.draw_tables(
            customers, word_weights, config.random(_PARENT_TABLES, sweep, shard)
        )
        yield _build_seating_batch(
            shard, tables, customers, parent_tables, parent.prior
        )

    row = F.floor(F.col("shard") / grid.side)
    column = F.col("shard") % grid.side
    decrements_df = stacked(
        bigrams.select(row.alias("shard"), "context_joined"),
        bigrams.select(column.alias("shard"), "dish_joined"),
    )
    return process_shards(
        vocabulary.select("shard", "counts"),
        decrements_df,
        resample_shard,
        _SEATING_SCHEMA,
    )


def _compute_word_factors(
    vocabulary: DataFrame,
    samples: tuple[DataFrame, ...],
    parents: tuple[_ParentTotals, ...],
    prior: PitmanYorPrior,
) -> DataFrame:
    """Compute each word's predictive probability factors from all sampled seating states."""

    def compute_factors(key: tuple, rows: pa.Table) -> pa.Table:
        counts = unpack_column(rows, "counts")
        order = rows["sample"].drop_null().to_numpy().argsort()
        tables, masses = (
            unpack_column(rows, name).reshape(len(parents), -1)[order]
            for name in ("tables", "mass")
        )
        normalizers = 1 / (prior.strength + counts)
        unigrams = [parent.probability(mass) for parent, mass in zip(parents, masses)]
        row = pack_row(
            shard=key[0].as_py(),
            words=unpack_column(rows, "words"),
            counts=counts,
            shares=normalizers.astype(np.float32),
            backoffs=(prior.parent_mass(tables) * normalizers)
            .astype(np.float32)
            .T.ravel(),
            unigrams=np.array(unigrams, np.float32).T.ravel(),
        )
        return pa.Table.from_batches([row])

    indexed_samples = [
        seating.select("shard", "tables", "mass", F.lit(i).alias("sample"))
        for i, seating in enumerate(samples)
    ]
    return (
        stacked(vocabulary, *indexed_samples)
        .groupBy("shard")
        .applyInArrow(
            compute_factors,
            "shard long, words binary, counts binary, shares binary, backoffs binary, unigrams binary",
        )
    )


def _compute_bigram_weights(
    blocks: DataFrame, samples: tuple[DataFrame, ...], prior: PitmanYorPrior
) -> DataFrame:
    """Compute each bigram's weight as its count minus the discount times its mean table count."""
    num_samples = len(samples)

    def compute_weights(key: tuple, rows: pa.Table) -> pa.Table:
        mean_tables = (
            unpack_column(rows, "tables").reshape(num_samples, -1).mean(axis=0)
        )
        weights = (unpack_column(rows, "counts") - prior.discount * mean_tables).astype(
            np.float32
        )
        return pa.Table.from_batches([pack_row(shard=key[0].as_py(), weights=weights)])

    block_inputs = stacked(
        blocks.select("shard", "counts"),
        *[sample.select("shard", "tables") for sample in samples]
    )
    return block_inputs.groupBy("shard").applyInArrow(
        compute_weights, "shard long, weights binary"
    )
