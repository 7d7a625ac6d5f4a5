"""Streaming deduplication with no watermark, so arbitrarily late duplicates are dropped."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.operators.cleaning import valid_lines


def deduplicate_valid_lines(feed: DataFrame, *columns: str) -> DataFrame:
    """Return `line_id` and `columns` from the feed's valid lines, deduplicated by `line_id`."""
    return deduplicate_stream(
        valid_lines(feed).select("line_id", *columns), ["line_id"]
    )


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by `keys`, storing only keys in state. Rows with equal keys must be identical."""
    return deduplicate_within_batches(stream).dropDuplicates(keys)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side partial aggregation. Without this step, every row
    of a hot key would be shuffled to a single task.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return df.mapInArrow(drop_duplicates, df.schema)
