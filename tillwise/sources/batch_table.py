"""A Parquet table written incrementally in numbered batches."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise import files, schemas
from tillwise.errors import MissingInputError
from tillwise.plans.materialize import create_small_df

CHANGES_PER_SNAPSHOT = 16
# Commit markers are sharded into subdirectories so a long-lived table only lists recent ones.
BATCHES_PER_SHELF = 256

_SNAPSHOT, _CHANGES = "snapshot", "changes"
# Column that stores each row's original batch ID in snapshots of an append-only table.
_ORIGIN = "_appended_in"


class _Commit(NamedTuple):
    batch: int
    attempt: int
    kind: str


@dataclass(frozen=True)
class BatchTable:
    """An idempotent sink for `foreachBatch` and for incremental jobs.

    Each batch attempt is written to its own directory and committed with a marker file. Only the
    last committed attempt of a batch is read, so retries neither lose nor duplicate rows, and
    files are never modified or deleted.

    A batch is either a full snapshot or a set of changes. Reads start from the latest snapshot;
    if the table has `keys`, they return the latest row per key. Snapshots preserve the original
    batch ID of appended rows.

    All batches are partitioned by `partition_by`; snapshots are also partitioned by `cluster_by`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    horizon: float = math.inf

    def before(self, batch: int) -> "BatchTable":
        """Return the table as it was before `batch`, whether or not that batch has been written."""
        return replace(self, horizon=batch)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return next((commit.batch + 1 for commit in self._commits()), 0)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._latest(self.history())

    def read_batch(self, batch: int) -> DataFrame:
        """Return the rows appended by `batch`, or all rows it wrote if it was not an append.

        For a non-append snapshot, this is the full table.
        """
        commit = next(self.before(batch + 1)._commits(), None)
        if commit is None or commit.batch != batch:
            raise MissingInputError(f"{self.path} has no finished batch {batch}.")
        return self._scan([commit]).where(F.col("batch") == batch).drop("batch")

    def lookup(self, keys_df: DataFrame, predicate: Column | str = "true") -> DataFrame:
        """Return the current rows that match `keys_df` on all its columns, which must be keys.

        The semi join runs first to avoid deduplicating rows for other keys. Use `predicate` to
        prune partitions that cannot contain a match.
        """
        return self._latest(
            self.history().where(predicate).join(keys_df, keys_df.columns, "left_semi")
        )

    def history(self) -> DataFrame:
        """Return all row versions from the latest snapshot onward, with their `batch` ID."""
        return self._scan(self._live_commits())

    def folders(self) -> list[str]:
        """Return the directories that `history` reads."""
        return list(map(self._folder, self._live_commits()))

    def note(self) -> Any:
        """Return the metadata saved with the last committed batch, or None for a new table."""
        commit = next(self._commits(), None)
        return commit and files.read_json(
            self.spark, f"{self._folder(commit)}/_note.json"
        )

    def overwrite(self, rows: DataFrame, batch: int, metadata: Any = None) -> None:
        """Replace the table's contents with `rows`."""
        self._write(rows, batch, _SNAPSHOT, metadata)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add `rows` to an append-only table.

        Only `rows` are written, except for periodic snapshots that keep reads cheap.
        """
        previous_table = self.before(batch)
        if len(previous_table._live_commits()) <= CHANGES_PER_SNAPSHOT:
            self._write(rows, batch, _CHANGES)
        else:
            changes_df = rows.to(self.schema).withColumn("batch", F.lit(batch))
            snapshot_df = (
                previous_table.history()
                .unionByName(changes_df)
                .withColumnRenamed("batch", _ORIGIN)
            )
            snapshot_schema = schemas.schema(self.schema, **{_ORIGIN: schemas.LONG})
            replace(self, schema=snapshot_schema).overwrite(snapshot_df, batch)

    def upsert(self, rows: DataFrame, batch: int, metadata: Any = None) -> None:
        """Insert or update rows by key.

        Only `rows` are written, except for periodic snapshots that keep reads cheap.
        """
        previous_table = self.before(batch)
        commits = previous_table._live_commits()
        if len(commits) <= CHANGES_PER_SNAPSHOT:
            self._write(rows, batch, _CHANGES if commits else _SNAPSHOT, metadata)
        else:
            changes_df = rows.to(self.schema).withColumn("batch", F.lit(batch))
            self.overwrite(
                self._latest(previous_table.history().unionByName(changes_df)),
                batch,
                metadata,
            )

    def _write(
        self, rows: DataFrame, batch: int, kind: str, metadata: Any = None
    ) -> None:
        attempt = len(files.list_names(self.spark, f"{self.path}/batch={batch}"))
        attempt_dir = self._folder(_Commit(batch, attempt, kind))
        rows = rows.to(self.schema)
        partition_columns = list(self.partition_by)
        if kind == _SNAPSHOT and self.cluster_by:
            partition_columns += self.cluster_by
            rows = rows.hint("rebalance", *partition_columns)
        rows.write.parquet(attempt_dir, partitionBy=partition_columns)
        if metadata is not None:
            files.write_json(self.spark, f"{attempt_dir}/_note.json", metadata)
        shard = batch // BATCHES_PER_SHELF
        files.touch(
            self.spark, f"{self.path}/_commits/{shard}/{batch}.{attempt}.{kind}"
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/batch={commit.batch}/attempt={commit.attempt}"

    def _commits(self) -> Iterator[_Commit]:
        """Yield the last committed attempt of each batch before `horizon`, newest batch first."""
        commits_dir = f"{self.path}/_commits"
        for shard in sorted(
            map(int, files.list_names(self.spark, commits_dir)), reverse=True
        ):
            markers = [
                name.split(".")
                for name in files.list_names(self.spark, f"{commits_dir}/{shard}")
            ]
            attempts = sorted(
                _Commit(int(batch), int(attempt), kind)
                for batch, attempt, kind in markers
            )
            last_attempts = {
                commit.batch: commit
                for commit in attempts
                if commit.batch < self.horizon
            }
            yield from reversed(last_attempts.values())

    def _live_commits(self) -> list[_Commit]:
        """Return the commits back to and including the latest snapshot, newest first."""
        commits = []
        for commit in self._commits():
            commits.append(commit)
            if commit.kind == _SNAPSHOT:
                break
        return commits

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        """Read `commits`, scanning directories with the same partition layout together."""
        output_schema = schemas.schema(self.schema, batch=schemas.LONG)
        if not commits:
            return create_small_df(self.spark, [], output_schema)
        read_schema = schemas.schema(output_schema, **{_ORIGIN: schemas.LONG})
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        batch = F.coalesce(_ORIGIN, "batch").alias("batch")
        scans = [
            reader.parquet(*map(self._folder, group)).select(*self.schema.names, batch)
            for _, group in groupby(
                commits, lambda commit: bool(self.cluster_by) and commit.kind
            )
        ]
        return reduce(DataFrame.union, scans)

    def _latest(self, history_df: DataFrame) -> DataFrame:
        if not self.keys:
            return history_df.drop("batch")
        # Window partitions stay small: a key has at most one row per batch, and snapshots limit
        # the number of batches.
        window = Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        ranked_df = history_df.withColumn("_age", F.row_number().over(window))
        return ranked_df.where(F.col("_age") == 1).select(self.schema.names)
