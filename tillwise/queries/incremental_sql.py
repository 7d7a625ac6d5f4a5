"""DuckDB reference SQL: full recomputes that the incremental tables must match."""

from tillwise.queries import common_sql as sql

TRANSACTIONS_MERGE = sql.build_statement(
    sql.MERGED, f"SELECT * REPLACE ({sql.MONEY_AS_DOUBLES}) FROM merged"
)

RFM_INCREMENTAL_UPSERT = sql.build_statement(
    sql.CLEAN,
    sql.MERGED,
    sql.measures("merged"),
    sql.SCORES,
    f"""
    SELECT {sql.RFM_COLUMNS}, customer_id NOT IN (SELECT customer_id FROM clean) AS is_new
    FROM scores""",
)

COHORT_INCREMENTAL_UPDATE = sql.build_statement(
    sql.CLEAN,
    sql.MERGED,
    sql.cells("clean", "earlier"),
    sql.cells("merged", "later"),
    """
    SELECT cohort_month, period, coalesce(earlier.active, 0) AS active_before,
           coalesce(later.active, 0) AS active,
           coalesce(max(later.cohort_size) OVER (PARTITION BY cohort_month), 0) AS cohort_size,
           later.retention_pct
    FROM earlier FULL JOIN later USING (cohort_month, period)""",
)
