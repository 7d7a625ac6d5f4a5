"""An incrementally loaded transactions table, equivalent to cleaning all the data from scratch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import files, schemas
from tillwise.errors import MissingInputError
from tillwise.operators.cleaning import flag_rare_countries, valid_lines
from tillwise.plans.joins import join_lookup
from tillwise.plans.materialize import checkpoint
from tillwise.plans.sizing import small_tasks
from tillwise.schemas import POSTED_TRANSACTIONS
from tillwise.settings import DEFAULTS
from tillwise.sources.batch_table import BatchTable

_LINES_SCHEMA = schemas.schema(POSTED_TRANSACTIONS, is_held=schemas.BOOLEAN)
_COUNTRY_COUNTS_SCHEMA = schemas.schema(
    country=schemas.TEXT,
    valid_lines=schemas.LONG,
    count=schemas.LONG,
    counted_in=schemas.LONG,
)


class Ledger:
    """Stores transactions in numbered batches, holding back lines from rare countries.

    Each batch is partitioned by `is_held` into the lines it accepted or released and the new lines
    it held back, so derived tables only need to read each batch once. Both partitions are
    committed in the batch's final write, so an interrupted batch has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_country_lines: int = DEFAULTS.min_country_lines,
    ):
        self.spark = spark
        self.folder = folder
        self.min_country_lines = min_country_lines
        self._lines = BatchTable(
            spark, f"{folder}/transactions", _LINES_SCHEMA, partition_by=["is_held"]
        )
        self._countries = BatchTable(
            spark, f"{folder}/countries", _COUNTRY_COUNTS_SCHEMA, ["country"]
        )

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        return self._lines.next_batch()

    def transactions(self) -> DataFrame:
        """Read the full transactions table, excluding held lines."""
        return _select_partition(self._lines.read(), is_held=False)

    def transaction_folders(self) -> list[str]:
        """List the immutable Parquet folders that make up the current transactions snapshot."""
        folders = [f"{folder}/is_held=false" for folder in self._lines.folders()]
        return [folder for folder in folders if files.exists(self.spark, folder)]

    def added_in(self, batch_id: int) -> DataFrame:
        """Return the transactions added in a batch, including previously held lines it released."""
        return _select_partition(self._lines.read_batch(batch_id), is_held=False)

    def held_after(self, batch_id: int) -> DataFrame:
        """Return valid lines whose country was still below `min_country_lines` after a batch."""
        counts_df = self._countries.before(batch_id + 1).read()
        rare_countries_df = counts_df.where(
            F.col("valid_lines") < self.min_country_lines
        )
        return self._ever_held(batch_id + 1, rare_countries_df)

    def start(self, extract_df: DataFrame) -> None:
        """Clean and load the extract as batch 0 with a null `line_id`, unless already loaded."""
        if self.next_batch() == 0:
            self.admit(valid_lines(extract_df).withColumn("line_id", F.lit(None)), 0)

    def merge(self, posted_df: DataFrame) -> None:
        """Append posted lines as the next batch, skipping any `line_id` already in the ledger."""
        batch_id = self.next_batch()
        if batch_id == 0:
            raise MissingInputError(
                f"No ledger in {self.folder}. Start one from an extract first."
            )
        # IDs increase over time, so pushing down a range filter skips most earlier Parquet files.
        min_id, max_id = posted_df.agg(F.min("line_id"), F.max("line_id")).first()
        in_range = F.col("line_id").between(min_id, max_id)
        existing_ids_df = self._lines.read().where(in_range).select("line_id")
        incoming_df = (
            valid_lines(posted_df).select(POSTED_TRANSACTIONS.names).distinct()
        )
        with small_tasks(posted_df):
            new_lines_df = checkpoint(
                incoming_df.join(existing_ids_df, "line_id", "left_anti")
            )
        if new_lines_df.take(1):
            self.admit(new_lines_df, batch_id)

    def admit(self, lines_df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. The input lines must be materialized, valid and new."""
        lines_df = lines_df.to(POSTED_TRANSACTIONS)
        with small_tasks(lines_df):
            counts_df = self._count_countries(lines_df, batch_id)
            min_lines = self.min_country_lines
            total = F.col("valid_lines")
            previous_total = F.col("valid_lines") - F.col("count")
            newly_eligible_df = counts_df.where(
                previous_total.between(1, min_lines - 1) & (total >= min_lines)
            )
            if batch_id > 0 and newly_eligible_df.take(1):
                lines_df = lines_df.unionByName(
                    self._ever_held(batch_id, newly_eligible_df)
                )
            flagged_df = flag_rare_countries(lines_df, counts_df, min_lines)
            self._lines.append(
                flagged_df.withColumnRenamed("is_rare", "is_held"), batch_id
            )

    def _count_countries(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the `count` and cumulative `valid_lines` of each country in a batch."""
        batch_counts_df = lines_df.dropna(subset="country").groupBy("country").count()
        previous_df = self._countries.before(batch_id).lookup(
            batch_counts_df.select("country")
        )
        totals_df = (
            batch_counts_df.join(
                previous_df.select("country", "valid_lines"), "country", "left"
            )
            .withColumn("valid_lines", F.zeroifnull("valid_lines") + F.col("count"))
            .withColumn("counted_in", F.lit(batch_id))
        )
        self._countries.upsert(totals_df, batch_id)
        return self._countries.read_batch(batch_id).where(
            F.col("counted_in") == batch_id
        )

    def _ever_held(self, batch_id: int, countries_df: DataFrame) -> DataFrame:
        """Return lines from the given countries that were held in any batch before `batch_id`."""
        held_df = _select_partition(self._lines.before(batch_id).read(), is_held=True)
        matched_df = join_lookup(
            held_df, countries_df.select("country"), "country", "left_semi"
        )
        return matched_df.select(held_df.columns)


def _select_partition(lines_df: DataFrame, is_held: bool) -> DataFrame:
    return lines_df.where(F.col("is_held") == is_held).drop("is_held")
