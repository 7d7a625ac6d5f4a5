"""Streaming jobs that append invoice lines to a table exactly once."""

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.incremental.ledger import Ledger
from tillwise.operators.cleaning import valid_lines
from tillwise.plans.joins import join_lookup
from tillwise.plans.materialize import persisted
from tillwise.settings import DEFAULTS
from tillwise.sources import exports
from tillwise.streaming.copies import deduplicate_valid_lines
from tillwise.streaming.job import StreamJob

_FILE_LINES_SCHEMA = schemas.schema(
    schemas.schema(file_name=schemas.TEXT), schemas.TRANSACTIONS
)
_REJECTED_FILES_SCHEMA = schemas.schema(file_name=schemas.TEXT, fault=schemas.TEXT)


class ExportIngest(StreamJob):
    """Parses landing export files, appending valid lines and quarantining malformed records.

    A file that is not text, or has the wrong column order, must not block the stream permanently.
    It is recorded in a table of rejected files, and none of its lines are ingested.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = self._table("valid_lines", _FILE_LINES_SCHEMA)
        self.quarantine = self._table("malformed_records", schemas.EXPORT_LINES)
        self.refused = self._table("refused_files", _REJECTED_FILES_SCHEMA)

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.refused.append(exports.find_invalid_files(batch_df), batch_id)
        accepted = join_lookup(
            batch_df, self.refused.read_batch(batch_id), "file_name", "left_anti"
        )
        records = exports.parse_records(accepted)
        self.quarantine.append(exports.select_malformed_lines(records), batch_id)
        self.lines.append(valid_lines(exports.select_parsed_lines(records)), batch_id)

    def read(self) -> DataFrame:
        return self.lines.read()


class FeedCleaner(StreamJob):
    """Cleans the live feed into a ledger that buffers countries below `min_country_lines`.

    Buffered lines are stored in a table rather than in state keyed by country, which would skew
    most of the feed onto the single task that handles the shop's home country.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_country_lines: int = DEFAULTS.min_country_lines,
    ):
        super().__init__(spark, folder)
        self.ledger = Ledger(spark, folder, min_country_lines)

    def changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_valid_lines(stream, *schemas.TRANSACTIONS.names)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            self.ledger.admit(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.ledger.transactions()
