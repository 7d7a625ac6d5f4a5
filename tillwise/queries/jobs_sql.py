"""DuckDB reference SQL for the batch jobs that do not fit a model."""

from tillwise.queries import common_sql as sql

PREPROCESS_JOB = sql.build_statement(
    sql.RECORDS,
    sql.clean("parsed"),
    f"SELECT * EXCLUDE (file_name) REPLACE ({sql.MONEY_AS_DOUBLES}) FROM clean",
)

RFM_JOB = sql.build_statement(
    sql.METRICS, sql.SCORES, f"SELECT {sql.RFM_COLUMNS} FROM scores"
)

COHORT_JOB = sql.build_statement(
    sql.CLEAN,
    sql.cells(),
    """
    SELECT cohort_month, period, active, cohorts.cohort_size, retention_pct
    FROM (
        SELECT cohort_month, cohort_size,
               unnest((SELECT list(DISTINCT period) FROM cells)) AS period
        FROM cells WHERE cells.period = 0) AS cohorts
    LEFT JOIN cells USING (cohort_month, period)""",
)

# Net quantity = max(0, minimum running balance from the sale onward - balance before the sale).
RETURNS_MATCHING_JOB = sql.build_statement(
    sql.CLEAN,
    """movements AS (
        SELECT customer_id, product_id, invoice_ts, invoice_id, unit_price, sum(quantity) AS units
        FROM clean GROUP BY ALL
        UNION ALL
        SELECT customer_id, product_id, invoice_ts, NULL, NULL, sum(quantity) FROM invoice_lines
        WHERE quantity < 0 AND unit_price > 0 AND product_id IS NOT NULL AND invoice_ts IS NOT NULL
        GROUP BY ALL)""",
    """stocks AS (
        SELECT *, row_number() OVER in_order AS place, sum(units) OVER in_order AS stock
        FROM movements
        WINDOW in_order AS (
            PARTITION BY customer_id, product_id
            ORDER BY invoice_ts NULLS LAST, units < 0, invoice_id NULLS FIRST, unit_price))""",
    """
    SELECT customer_id, product_id, invoice_ts, invoice_id, unit_price::DOUBLE AS unit_price,
           units::BIGINT AS quantity,
           least(units, stock - min(stock) OVER (
               PARTITION BY customer_id, product_id ORDER BY place DESC))::BIGINT
               AS returned_quantity,
           ((quantity - returned_quantity)::DECIMAL(20, 0) * unit_price)::DOUBLE AS net_total
    FROM stocks QUALIFY units > 0""",
)
