"""Shared fragments of the DuckDB reference SQL, written for clarity rather than scale.

Use `build_statement` to combine the common table expressions (CTEs) with a final SELECT.
"""

LINE_COLUMNS = "invoice_id, product_id, description, quantity, invoice_ts, unit_price, customer_id, country"
IS_VALID = "customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0"
LINE_TOTAL = "quantity::DECIMAL(20, 0) * unit_price"
MONEY_AS_DOUBLES = "unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total"
RFM_COLUMNS = """
    customer_id, recency, frequency, monetary::DOUBLE AS monetary,
    r_score, f_score, m_score, rfm_code"""


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    return f"WITH {', '.join(parts[:-1])} {parts[-1]}"


def clean(
    source: str = "invoice_lines", cte_name: str = "clean", total: str = LINE_TOTAL
) -> str:
    """Build a CTE that drops invalid rows and rare countries from `source` and adds line totals."""
    return f"""{cte_name} AS (
        SELECT *, {total} AS line_total FROM {source} WHERE {IS_VALID}
        QUALIFY country IS NULL OR count(*) OVER (PARTITION BY country) >= 10)"""


def measures(
    source: str = "clean", group_key: str = "NULL", spend: str = "sum(line_total)"
) -> str:
    """Build the `measures` CTE: RFM metrics from `source` by `group_key` and customer."""
    return f"""measures AS (
        SELECT {group_key} AS population, customer_id,
               min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
               (epoch_us(max(max(invoice_ts)) OVER (PARTITION BY {group_key}))
                - epoch_us(max(invoice_ts))) // 86400000000 + 1 AS recency,
               count(DISTINCT invoice_id) AS frequency, {spend} AS monetary
        FROM {source} GROUP BY 1, 2)"""


def _quintile(rank_fn: str, metric: str, tiebreaker: str = "") -> str:
    rank = f"{rank_fn}() OVER (PARTITION BY population ORDER BY {metric} NULLS LAST{tiebreaker})"
    denominator = f"greatest(count({metric}) OVER (PARTITION BY population) - 1, 1)"
    return f"greatest(1, ceil(5 * ({rank} - 1) / {denominator}))::INTEGER"


def cells(source: str = "clean", cte_name: str = "cells") -> str:
    """Build a CTE of retention and revenue for each cohort and period with buyers in `source`."""
    return f"""{cte_name} AS (
        SELECT *, round_even(active / cohort_size * 100 * 10, 0) / 10 AS retention_pct
        FROM (
            SELECT cohort, strftime(cohort, '%Y-%m') AS cohort_month,
                   date_diff('month', cohort, month)::INTEGER AS period,
                   count(DISTINCT customer_id) AS active, sum(line_total) AS revenue,
                   first(count(DISTINCT customer_id))
                       OVER (PARTITION BY cohort ORDER BY month) AS cohort_size
            FROM (
                SELECT *, date_trunc('month', invoice_ts)::DATE AS month,
                       min(month) OVER (PARTITION BY customer_id) AS cohort
                FROM {source} WHERE invoice_ts IS NOT NULL)
            GROUP BY cohort, month))"""


CLEAN = clean()
METRICS = f"{CLEAN}, {measures()}"
SCORES = f"""scores AS (
    SELECT *, r_score || '' || f_score || m_score AS rfm_code, (recency > 90)::INTEGER AS churned
    FROM (
        SELECT *,
               CASE WHEN recency IS NOT NULL THEN 6 - {_quintile("rank", "recency")} END AS r_score,
               {_quintile("row_number", "frequency", ", customer_id")} AS f_score,
               {_quintile("rank", "monetary")} AS m_score
        FROM measures))"""
SEGMENTS = """segments AS (
    SELECT * EXCLUDE (distances), list_min(distances) AS distance,
           CASE WHEN recency IS NOT NULL THEN list_position(distances, distance) - 1 END AS cluster,
           ['Champions', 'At Risk', 'Lost', 'Promising'][cluster + 1] AS segment
    FROM (
        SELECT *, [sqrt(pow((recency - c[1]) / 103, 2) + pow((frequency - c[2]) / 5.3::DOUBLE, 2)
                        + pow((monetary::DOUBLE - c[3]) / 1511, 2))
                   FOR c IN [[15, 18, 4000], [130, 6, 1100], [240, 1, 150], [40, 2, 300]]
                  ] AS distances
        FROM measures))"""
HISTORY = f"""{CLEAN}, seen AS (
        SELECT as_of_month, clean.*
        FROM (SELECT DISTINCT date_trunc('month', invoice_ts)::DATE AS as_of_month FROM clean)
        JOIN clean ON invoice_ts < as_of_month + INTERVAL 1 MONTH),
    {measures("seen", "as_of_month")}"""
PROFILES = f"""{METRICS}, {SCORES}, {SEGMENTS}, profiles AS (
    SELECT scores.*, segment, strftime(scores.first_ts, '%Y-%m') AS cohort_month,
           country, top_product
    FROM scores JOIN segments USING (customer_id)
    LEFT JOIN (
        SELECT customer_id, first(country ORDER BY invoice_ts DESC NULLS LAST, country) AS country
        FROM clean WHERE country IS NOT NULL GROUP BY 1) USING (customer_id)
    LEFT JOIN (
        SELECT customer_id, first(product_id ORDER BY spend DESC, product_id) AS top_product
        FROM (SELECT customer_id, product_id, sum(line_total) AS spend FROM clean GROUP BY ALL)
        WHERE product_id IS NOT NULL GROUP BY 1) USING (customer_id))"""
MONTHS = """months AS (
    SELECT unnest(generate_series(date_trunc('month', min(invoice_ts)), max(invoice_ts),
                                  INTERVAL 1 MONTH))::DATE AS month
    FROM clean)"""
POSTED = "posted AS (SELECT DISTINCT * FROM invoice_feed)"
VALID_POSTED = f"""{POSTED},
    valid_posted AS (SELECT *, {LINE_TOTAL} AS line_total FROM posted WHERE {IS_VALID})"""
MERGED = f"""{POSTED}, all_lines AS (
        SELECT line_id, {LINE_COLUMNS} FROM posted
        UNION ALL SELECT NULL, {LINE_COLUMNS} FROM invoice_lines),
    {clean("all_lines", "merged")}"""

_FIELD = '("(?:[^"]|"")*"|[^,"]*)'


def _number(field: str, value_expr: str, sql_type: str) -> str:
    is_number = rf"regexp_full_match(trim({field}, ' '), '-?[0-9]+(\.[0-9]+)?')"
    return f"CASE WHEN {is_number} THEN try_cast({value_expr} AS {sql_type}) END"


def _whole_number(field: str) -> str:
    return _number(field, f"split_part(trim({field}), '.', 1)", "BIGINT")


RECORDS = rf"""records AS (
    SELECT record_id, file_name, is_skipped, f,
           f[1] AS invoice_id, f[2] AS product_id, f[3] AS description,
           {_whole_number("f[4]")} AS quantity,
           CASE WHEN regexp_full_match(f[5], ' *\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d *')
                     THEN try_strptime(trim(f[5]), '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(f[5], ' *\d\d?/\d\d?/\d{{4}} \d\d?:\d\d *')
                     THEN try_strptime(trim(f[5]), '%m/%d/%Y %H:%M') END AS invoice_ts,
           {_number("f[6]", "trim(f[6])", "DECIMAL(14, 4)")} AS unit_price,
           {_whole_number("f[7]")} AS customer_id, f[8] AS country
    FROM (
        SELECT record_id, file_name,
               coalesce(raw_line = '' OR starts_with(raw_line, 'InvoiceNo,'), true) AS is_skipped,
               CASE WHEN NOT is_skipped AND regexp_full_match(raw_line, '{_FIELD}(,{_FIELD}){{7}}')
                    THEN [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
                          FOR x IN regexp_extract_all(raw_line || ',', '{_FIELD},', 1)] END AS f
        FROM invoice_exports)),
    parsed AS (SELECT file_name, {LINE_COLUMNS} FROM records WHERE f IS NOT NULL)"""
