"""Clean raw invoice lines into transactions.

A line is valid if it has a customer, a positive quantity and a positive price. Valid lines become
transactions unless their country is rare, which nearly always means that it was mistyped.
Duplicate lines and lines with a null date, invoice, product or country are retained.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import sum_or_zero
from tillwise.plans.joins import join_lookup
from tillwise.plans.materialize import checkpoint
from tillwise.schemas import require_columns
from tillwise.settings import DEFAULTS

MAX_LISTED_COUNTRIES = 1000

_VALIDATED_COLUMNS = ("customer_id", "quantity", "unit_price", "country")


def is_valid() -> Column:
    """Return a predicate for the three row-level validation rules; null counts as invalid."""
    return (
        F.col("customer_id").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
    )


def rejection_reason() -> Column:
    """Return the first `is_valid` rule that a line fails, or null for a valid line."""
    return (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(F.zeroifnull("quantity") <= 0, "bad_quantity")
        .when(F.zeroifnull("unit_price") <= 0, "bad_price")
    )


def line_total() -> Column:
    """Return quantity times unit price, without rounding."""
    return F.col("quantity") * F.col("unit_price")


def valid_lines(lines: DataFrame) -> DataFrame:
    """Filter to valid lines, regardless of country, and add `line_total`. Supports streaming."""
    require_columns(lines, _VALIDATED_COLUMNS, "the invoice lines")
    return lines.where(is_valid()).withColumn("line_total", line_total())


def count_countries(lines: DataFrame) -> DataFrame:
    """Count total lines (`count`) and `valid_lines` per country, and checkpoint the result."""
    require_columns(lines, _VALIDATED_COLUMNS, "the invoice lines")
    counts = [F.count("*").alias("count"), F.count_if(is_valid()).alias("valid_lines")]
    return checkpoint(lines.groupBy("country").agg(*counts))


def flag_rare_countries(
    df: DataFrame, countries: DataFrame, min_lines: int
) -> DataFrame:
    """Add `is_rare` from the checkpointed `count_countries` result. A null country is never rare.

    The data is heavily skewed towards one country, so it must not be shuffled on that key. A short
    list of rare countries is inlined as an `isin` predicate. The cardinality of free text grows
    with the data, though, so a long list is joined instead.
    """
    country = F.col("country")
    rare_countries = countries.where(
        country.isNotNull() & (F.col("valid_lines") < min_lines)
    ).select(country)
    rare_names = [row.country for row in rare_countries.take(MAX_LISTED_COUNTRIES + 1)]
    if len(rare_names) <= MAX_LISTED_COUNTRIES:
        return df.withColumn("is_rare", country.isNotNull() & country.isin(rare_names))
    flagged = join_lookup(
        df,
        rare_countries.withColumn("_rare", F.lit(True)),
        "country",
        "left",
        countries,
    )
    return flagged.select(*df.columns, F.col("_rare").isNotNull().alias("is_rare"))


def clean_lines(
    lines: DataFrame,
    min_country_lines: int = DEFAULTS.min_country_lines,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Return transactions: valid lines outside rare countries. Extra columns pass through.

    Pass a precomputed `count_countries` result as `countries` to avoid recomputing it.
    """
    countries = count_countries(lines) if countries is None else countries
    flagged = flag_rare_countries(valid_lines(lines), countries, min_country_lines)
    return flagged.where(~F.col("is_rare")).drop("is_rare")


def rejected_lines(
    lines: DataFrame, min_country_lines: int = DEFAULTS.min_country_lines
) -> DataFrame:
    """Return every line that `clean_lines` removes, with the first `reason` that applies."""
    flagged = flag_rare_countries(lines, count_countries(lines), min_country_lines)
    reason = F.coalesce(rejection_reason(), F.when(F.col("is_rare"), "rare_country"))
    return flagged.withColumn("reason", reason).dropna(subset="reason").drop("is_rare")


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed to one row per `line_id`."""
    # Redeliveries are exact duplicates, and grouping on all columns avoids a sort.
    return feed.drop("posted_ts").distinct()


def combine_with_feed(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the extract, which has no `line_id`, with the deduplicated feed of later lines."""
    return deduplicate_feed(feed).unionByName(lines, allowMissingColumns=True)


def quality_report(transactions: DataFrame, countries: DataFrame) -> DataFrame:
    """Return a single-row summary of the data removed and retained by cleaning.

    The raw line count comes from the `count_countries` result, which avoids rescanning the input.
    """
    raw_count = F.lit(countries.agg(sum_or_zero("count")).first()[0]).cast("long")
    # Two distinct counts expand their input, so pre-aggregate by customer and country.
    customer_countries = transactions.groupBy("customer_id", "country").agg(
        F.count("*").alias("lines"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    return customer_countries.agg(
        raw_count.alias("original_rows"),
        (raw_count - sum_or_zero("lines")).alias("removed_rows"),
        sum_or_zero("lines").alias("final_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("country").alias("countries"),
    )
