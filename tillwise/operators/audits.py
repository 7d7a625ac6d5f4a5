"""Impact audits for the cleaning rules: retained duplicates, dropped returns and country typos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import ratio, sum_or_zero
from tillwise.operators.cleaning import count_countries, flag_rare_countries, line_total
from tillwise.plans.joins import join_lookup
from tillwise.plans.materialize import checkpoint
from tillwise.plans.sizing import small_tasks
from tillwise.schemas import INVOICE_LINES
from tillwise.settings import DEFAULTS


def audit_duplicate_lines(transactions: DataFrame) -> DataFrame:
    """Count exact duplicate lines and the spend they add for each affected customer."""
    line_counts = transactions.groupBy(INVOICE_LINES.names).agg(
        F.count("*").alias("copies")
    )
    copies = F.col("copies")
    customers = line_counts.groupBy("customer_id").agg(
        F.count_if(copies > 1).alias("repeated_groups"),
        F.sum(copies - 1).alias("extra_lines"),
        F.sum(F.when(copies > 1, (copies - 1) * line_total())).alias("extra_spend"),
        F.sum(copies * line_total()).alias("monetary"),
    )
    with small_tasks(transactions):
        return checkpoint(customers.where(F.col("extra_lines") > 0))


def audit_customer_returns(
    lines: DataFrame, min_country_lines: int = DEFAULTS.min_country_lines
) -> DataFrame:
    """Compute each customer's gross spend after cleaning, dropped returns and net spend."""
    priced_lines = lines.where(
        F.col("customer_id").isNotNull() & (F.col("unit_price") > 0)
    )
    flagged_lines = flag_rare_countries(
        priced_lines, count_countries(lines), min_country_lines
    )
    is_sale = (F.col("quantity") > 0) & ~F.col("is_rare")
    is_return = F.col("quantity") < 0
    customers = (
        flagged_lines.where(is_sale | is_return)
        .groupBy("customer_id")
        .agg(
            sum_or_zero(F.when(~is_return, line_total())).alias("gross_spend"),
            F.count_if(is_return).alias("return_lines"),
            sum_or_zero(F.when(is_return, -line_total())).alias("returned_value"),
        )
    )
    return customers.withColumns(
        {
            "net_spend": F.col("gross_spend") - F.col("returned_value"),
            "return_rate": ratio("returned_value", "gross_spend"),
        }
    )


def audit_country_spellings(
    lines: DataFrame, min_country_lines: int = DEFAULTS.min_country_lines
) -> DataFrame:
    """Find countries differing from a more common one only in case, accents or surrounding spaces.

    Cleaning matches countries exactly, so each variant is either reported as a separate country
    or, if `is_dropped` is true, has its lines filtered out.
    """
    spellings = (
        count_countries(lines).where(F.col("valid_lines") > 0).dropna(subset="country")
    )
    normalised = spellings.withColumn(
        "name", F.collate(F.trim("country"), "UNICODE_CI_AI")
    )
    most_frequent = F.min(F.struct(-F.col("valid_lines"), "country"))["country"]
    canonical = checkpoint(
        normalised.groupBy("name").agg(most_frequent.alias("usual_spelling"))
    )
    return (
        join_lookup(normalised, canonical, "name")
        .where(F.col("country") != F.col("usual_spelling"))
        .withColumn("is_dropped", F.col("valid_lines") < min_country_lines)
        .select("country", "usual_spelling", "valid_lines", "is_dropped")
    )
