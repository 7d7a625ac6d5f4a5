"""DuckDB reference SQL for the cleaning queries."""

from tillwise.queries import common_sql as sql

INGEST_INVOICE_FILES = sql.build_statement(
    sql.RECORDS,
    "SELECT * EXCLUDE (file_name) REPLACE (unit_price::DOUBLE AS unit_price) FROM parsed",
)

EXPORT_FILE_AUDIT = sql.build_statement(
    sql.RECORDS,
    """
    SELECT file_name, count(*) AS records, count(*) FILTER (is_skipped) AS skipped,
           count(*) FILTER (NOT is_skipped AND f IS NULL) AS malformed, count(f) AS parsed,
           count(*) FILTER (f[5] IS NOT NULL AND invoice_ts IS NULL) AS bad_dates,
           count(*) FILTER (f[4] IS NOT NULL AND quantity IS NULL
                            OR f[6] IS NOT NULL AND unit_price IS NULL
                            OR f[7] IS NOT NULL AND customer_id IS NULL) AS bad_numbers
    FROM records GROUP BY file_name""",
)

CLEAN_TRANSACTIONS = sql.build_statement(
    sql.CLEAN, f"SELECT * REPLACE ({sql.MONEY_AS_DOUBLES}) FROM clean"
)

REJECTED_LINES = f"""
    SELECT * REPLACE (unit_price::DOUBLE AS unit_price)
    FROM (
        SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer'
                       WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                       WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
                       WHEN country IS NOT NULL
                            AND count(*) FILTER ({sql.IS_VALID}) OVER (PARTITION BY country) < 10
                            THEN 'rare_country' END AS reason
        FROM invoice_lines)
    WHERE reason IS NOT NULL"""

QUALITY_REPORT = sql.build_statement(
    sql.CLEAN,
    """
    SELECT (SELECT count(*) FROM invoice_lines) AS original_rows,
           (SELECT count(*) FROM invoice_lines) - count(*) AS removed_rows, count(*) AS final_rows,
           min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
           count(DISTINCT customer_id) AS customers, count(DISTINCT country) AS countries
    FROM clean""",
)

REPEATED_LINES_AUDIT = sql.build_statement(
    sql.CLEAN,
    f"""
    SELECT customer_id, count(*) FILTER (copy = 2) AS repeated_groups,
           count(*) FILTER (copy > 1) AS extra_lines,
           (sum(line_total) FILTER (copy > 1))::DOUBLE AS extra_spend,
           sum(line_total)::DOUBLE AS monetary
    FROM (SELECT *, row_number() OVER (PARTITION BY {sql.LINE_COLUMNS}) AS copy FROM clean)
    GROUP BY customer_id HAVING extra_lines > 0""",
)

CUSTOMER_RETURNS = sql.build_statement(
    sql.CLEAN,
    f"""movements AS (
        SELECT customer_id, line_total AS bought, 0 AS returned FROM clean
        UNION ALL
        SELECT customer_id, 0, -{sql.LINE_TOTAL} FROM invoice_lines
        WHERE customer_id IS NOT NULL AND quantity < 0 AND unit_price > 0)""",
    """
    SELECT customer_id, sum(bought)::DOUBLE AS gross_spend,
           count(*) FILTER (returned > 0) AS return_lines, sum(returned)::DOUBLE AS returned_value,
           sum(bought - returned)::DOUBLE AS net_spend,
           returned_value / nullif(gross_spend, 0) AS return_rate
    FROM movements GROUP BY customer_id""",
)

COUNTRY_SPELLING_AUDIT = f"""
    SELECT country,
           first(country) OVER (PARTITION BY strip_accents(lower(trim(country, ' ')))
                                ORDER BY count(*) DESC, country) AS usual_spelling,
           count(*) AS valid_lines, count(*) < 10 AS is_dropped
    FROM invoice_lines WHERE {sql.IS_VALID}
    GROUP BY country QUALIFY country != usual_spelling"""
