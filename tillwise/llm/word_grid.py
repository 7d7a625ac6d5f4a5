"""2D block partitioning of the bigram matrix.

Words are hash-partitioned into `side` shards. Block (i, j) holds the bigrams whose first word (the
context) is in shard i and whose second (the target, or `dish`) is in shard j. Each block therefore
needs only two shards of any word table, and a frequent word is spread over a whole row and column.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import Ragged, run_start_mask
from tillwise.llm.tables import sum_column
from tillwise.llm.text import Words, iter_text_chunks

# End-of-text token, also used as the context of each text's first word.
END = 0
TOKENS_PER_BLOCK = 3_000_000
_BYTES_PER_TOKEN = 6


def estimate_tokens(texts: DataFrame) -> int:
    """Estimate the total token count of the `text` column. Used only to size the blocks."""
    return (
        sum_column(texts, F.zeroifnull(F.octet_length("text")) + _BYTES_PER_TOKEN)
        // _BYTES_PER_TOKEN
    )


def iter_bigram_hashes(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (context hashes, token hashes, row indices) for each chunk of texts."""
    for row_slice, chunk in iter_text_chunks(texts):
        words = Words.of(chunk).hashes()
        tokens = Ragged.from_lengths(
            np.insert(words.values, words.offsets[1:], END), words.lengths + 1
        )
        yield np.roll(tokens.values, 1), tokens.values, tokens.rows + row_slice.start


def encode_bigram_keys(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Pack two shard-local word indices into a 64-bit key, negative if either index is -1."""
    return contexts.astype(np.int64) << 32 | targets


def merge_counts(
    partials: Iterator[Sequence[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally merge partial (keys, counts) into sorted distinct keys and their totals."""
    keys = counts = np.zeros(0, np.int64)
    for new_keys, new_counts in partials:
        keys = np.concatenate([keys, new_keys])
        counts = np.concatenate([counts, new_counts])
        order = keys.argsort()
        starts = np.flatnonzero(run_start_mask(keys[order]))
        keys = keys[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
    return keys, counts


def pack_row(**values) -> pa.RecordBatch:
    """Pack scalars and arrays into a single-row record batch.

    The arrays have millions of mostly small elements. They are downcast and compressed into binary
    values, so the JVM can move them without materializing or converting each element.
    """

    def compress(array: np.ndarray) -> bytes:
        if array.dtype.kind == "i" and array.min(initial=0) >= 0:
            array = array.astype(np.min_scalar_type(array.max(initial=0)))
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as stream:
            stream.write(array.dtype.str.encode())
            stream.write(array.tobytes())
        return sink.getvalue().to_pybytes()

    row = {
        name: compress(value) if np.ndim(value) else value
        for name, value in values.items()
    }
    return pa.RecordBatch.from_pylist([row])


def unpack_column(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Decompress and concatenate a column of `pack_row` arrays, upcasting integers to int64."""
    arrays = []
    for blob in rows[column].drop_null():
        content = pa.CompressedInputStream(
            pa.BufferReader(blob.as_buffer()), "zstd"
        ).read()
        array = np.frombuffer(content, content[:3].decode(), offset=3)
        arrays.append(array if array.dtype.kind == "f" else array.astype(np.int64))
    return np.concatenate(arrays or [np.zeros(0, np.int64)])


def stacked(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class WordGrid:
    """Square grid of blocks. Word rows and block rows both use `shard` as their partition key."""

    side: int

    @classmethod
    def for_tokens(cls, n_tokens: int) -> "WordGrid":
        """Create a grid sized so that each block fits in one task's memory."""
        return cls(max(3, math.ceil(math.sqrt(n_tokens / TOKENS_PER_BLOCK))))

    def block_of(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the block ID for each pair of word hashes."""
        return contexts % self.side * self.side + targets % self.side

    def to_blocks(
        self, words: DataFrame, context_cols: Sequence[str], dish_cols: Sequence[str]
    ) -> DataFrame:
        """Replicate each word shard to its grid row as `context_*` and grid column as `dish_*`."""
        indices = F.sequence(F.lit(0), F.lit(self.side - 1))
        shard = F.col("shard")

        def replicate(
            block_fn: Callable, prefix: str, names: Sequence[str]
        ) -> DataFrame:
            columns = [F.col(name).alias(f"{prefix}_{name}") for name in names]
            return words.select(
                F.explode(F.transform(indices, block_fn)).alias("shard"), *columns
            )

        return stacked(
            replicate(
                lambda column: shard * self.side + column, "context", context_cols
            ),
            replicate(lambda row: row * self.side + shard, "dish", dish_cols),
        )


ShardProcessor = Callable[
    [int, pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def process_shards(
    tables: DataFrame, stream: DataFrame, processor: ShardProcessor, schema: str
) -> DataFrame:
    """Run `processor` per `shard`, buffering its `tables` rows and streaming its `stream` rows."""

    def iter_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            is_streamed = batch["passes"].to_numpy(False)
            starts = np.flatnonzero(
                run_start_mask(shards) | run_start_mask(is_streamed)
            ).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield int(shards[start]), is_streamed[start], batch[start:end]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, runs in groupby(iter_runs(batches), key=lambda run: run[0]):
            buffered, streamed = [], ()
            for _, is_streamed, rows in runs:
                if is_streamed:
                    streamed = chain([rows], (run[2] for run in runs))
                    break
                buffered.append(rows)
            yield from processor(
                shard, pa.Table.from_batches(buffered, rows.schema), streamed
            )

    combined_df = stacked(
        tables.withColumn("passes", F.lit(False)),
        stream.withColumn("passes", F.lit(True)),
    )
    sorted_df = combined_df.repartition("shard").sortWithinPartitions("shard", "passes")
    return sorted_df.mapInArrow(process_partition, schema)
