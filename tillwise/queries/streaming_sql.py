"""DuckDB SQL batch queries that compute the expected results of the streaming jobs."""

from tillwise.queries import common_sql as sql

_PURCHASES = f"""{sql.CLEAN}, {sql.VALID_POSTED},
    purchases AS (SELECT * FROM clean UNION ALL BY NAME SELECT * FROM valid_posted)"""

STREAM_INGEST_FILES = sql.build_statement(
    sql.RECORDS,
    f"valid AS (SELECT *, {sql.LINE_TOTAL} AS line_total FROM parsed WHERE {sql.IS_VALID})",
    f"SELECT * REPLACE ({sql.MONEY_AS_DOUBLES}) FROM valid",
)

STREAM_CLEAN_TRANSACTIONS = sql.build_statement(
    sql.POSTED,
    sql.clean("posted"),
    f"SELECT * EXCLUDE (posted_ts) REPLACE ({sql.MONEY_AS_DOUBLES}) FROM clean",
)

STREAM_QUALITY_COUNTS = f"""
    SELECT posted_ts::DATE AS posted_day, count(*) AS deliveries,
           count(DISTINCT line_id) AS line_count,
           count(DISTINCT line_id) FILTER (customer_id IS NULL) AS no_customer,
           count(DISTINCT line_id) FILTER (customer_id IS NOT NULL AND coalesce(quantity, 0) <= 0)
               AS bad_quantity,
           count(DISTINCT line_id)
               FILTER (customer_id IS NOT NULL AND quantity > 0 AND coalesce(unit_price, 0) <= 0)
               AS bad_price,
           count(DISTINCT line_id) FILTER ({sql.IS_VALID}) AS valid_lines,
           count(DISTINCT line_id) FILTER (invoice_ts IS NULL) AS undated,
           count(DISTINCT line_id) FILTER (posted_ts > invoice_ts + INTERVAL 24 HOUR) AS late
    FROM invoice_feed GROUP BY posted_day"""

STREAM_MONTHLY_REVENUE = sql.build_statement(
    sql.VALID_POSTED,
    """
    SELECT date_trunc('month', invoice_ts)::DATE AS month, country, count(*) AS line_count,
           sum(line_total)::DOUBLE AS revenue
    FROM valid_posted WHERE invoice_ts IS NOT NULL AND country IS NOT NULL GROUP BY ALL""",
)

STREAM_ORDER_VALUES = sql.build_statement(
    sql.VALID_POSTED,
    """
    SELECT invoice_id, count(*) AS line_count, sum(line_total)::DOUBLE AS order_value,
           min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
    FROM valid_posted WHERE invoice_id IS NOT NULL GROUP BY invoice_id""",
)

STREAM_CUSTOMER_SEGMENTS = sql.build_statement(
    _PURCHASES,
    sql.measures("purchases"),
    sql.SEGMENTS,
    """
    SELECT customer_id, last_ts, recency, frequency, monetary::DOUBLE AS monetary, segment
    FROM segments""",
)

STREAM_CHURN_ALERTS = sql.build_statement(
    _PURCHASES,
    """times AS (
        SELECT DISTINCT customer_id, invoice_ts FROM purchases WHERE invoice_ts IS NOT NULL)""",
    """
    SELECT customer_id, invoice_ts AS last_purchase_ts, invoice_ts + INTERVAL 90 DAY AS churned_ts,
           lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS returned_ts
    FROM times QUALIFY churned_ts <= coalesce(returned_ts, max(invoice_ts) OVER ())""",
)

STREAM_EVENT_RFM = sql.build_statement(
    """purchases AS (
        SELECT user_id AS customer_id, event_id AS invoice_id, ts AS invoice_ts, value AS line_total
        FROM events
        WHERE event_type = 'purchase' AND user_id IS NOT NULL AND isfinite(value) AND value > 0)""",
    sql.measures("purchases"),
    "SELECT customer_id, last_ts, recency, frequency, monetary FROM measures",
)
