"""Base classes for streaming jobs: checkpoint location, output tables and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.session import configured
from tillwise.sources.batch_table import BatchTable

# Late data is always accepted, so state is never evicted and must be kept off the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that incrementally updates its output tables.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID, and a `BatchTable`
    replaces the earlier attempt with the replay. A job restarted on the same folder therefore has
    exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan that emits the new or updated rows of each micro-batch."""

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last committed batch."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        Args:
            stream: The input streaming DataFrame.
            interval: The trigger interval, such as "1 minute". If omitted, the query processes all
                available data and then stops.
            state_partitions: Overrides `spark.sql.shuffle.partitions`. Fixed after the first start.
        """
        conf = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONF.items()
        }
        if state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.save)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A streaming query copies the session config when it starts.
        with configured(self.spark, conf):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream, state_partitions=state_partitions).awaitTermination()
        return self.read()

    def _table(
        self, name: str, schema: StructType, keys: Sequence[str] = ()
    ) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, keys)


class AggregateJob(StreamJob):
    """A streaming aggregation whose changed groups are upserted into one table."""

    table_name: str
    schema: StructType
    keys: Sequence[str]

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table(self.table_name, self.schema, self.keys).upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table(self.table_name, self.schema, self.keys).read()
