"""DuckDB reference SQL for the cohort queries."""

from tillwise.queries import common_sql as sql

_FILLED = f"""{sql.CLEAN}, {sql.cells()}, {sql.MONTHS}, filled AS (
    SELECT starts.cohort_month, month, date_diff('month', starts.cohort, month)::INTEGER AS period,
           starts.cohort_size, coalesce(cells.active, 0) AS active,
           coalesce(cells.revenue, 0) AS revenue
    FROM (SELECT * FROM cells WHERE period = 0) AS starts
    JOIN months ON month >= starts.cohort
    LEFT JOIN cells ON cells.cohort = starts.cohort
                   AND cells.period = date_diff('month', starts.cohort, month))"""

COHORT_ASSIGNMENT = sql.build_statement(
    sql.CLEAN,
    """
    SELECT invoice_id, product_id, customer_id, invoice_ts, line_total::DOUBLE AS line_total,
           strftime(invoice_ts, '%Y-%m') AS invoice_month,
           strftime(first_ts, '%Y-%m') AS cohort_month,
           (12 * (year(invoice_ts) - year(first_ts))
            + month(invoice_ts) - month(first_ts))::INTEGER AS period
    FROM (SELECT *, min(invoice_ts) OVER (PARTITION BY customer_id) AS first_ts FROM clean)""",
)

COHORT_MATRIX = sql.build_statement(
    sql.CLEAN,
    sql.cells(),
    f"""
    SELECT cohort_month,
           {", ".join(f"max(retention_pct) FILTER (period = {k}) AS m{k}" for k in range(13))}
    FROM cells GROUP BY cohort_month""",
)

COHORT_RETENTION_TREND = sql.build_statement(
    _FILLED,
    """
    SELECT own.cohort_month, own.period, own.active, own.cohort_size,
           100 * own.active / own.cohort_size AS retention_pct,
           100 * sum(older.active) / sum(older.cohort_size) AS older_pct,
           own.active * sum(older.cohort_size) < sum(older.active) * own.cohort_size AS worse
    FROM filled AS own
    LEFT JOIN filled AS older ON older.period = own.period AND older.cohort_month < own.cohort_month
    WHERE own.period > 0 AND own.month < (SELECT max(month) FROM months)
    GROUP BY 1, 2, 3, 4""",
)

COHORT_REVENUE = sql.build_statement(
    _FILLED,
    """
    SELECT cohort_month, period, cohort_size, revenue::DOUBLE AS revenue,
           (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY period))::DOUBLE / cohort_size
               AS cumulative_per_customer
    FROM filled""",
)

MONTHLY_GROWTH_ACCOUNTING = sql.build_statement(
    sql.CLEAN,
    sql.MONTHS,
    """visits AS (
        SELECT customer_id, date_trunc('month', invoice_ts)::DATE AS month, sum(line_total) AS spend
        FROM clean WHERE invoice_ts IS NOT NULL GROUP BY ALL)""",
    """judged AS (
        SELECT *, month = min(month) OVER customer AS is_new,
               (month - INTERVAL 1 MONTH)::DATE IN list(month) OVER customer AS is_retained,
               (month + INTERVAL 1 MONTH)::DATE IN list(month) OVER customer AS stays
        FROM visits WINDOW customer AS (PARTITION BY customer_id))""",
    """
    SELECT months.month, count(customer_id) AS active, count(*) FILTER (is_new) AS new_customers,
           count(*) FILTER (is_retained) AS retained,
           count(*) FILTER (NOT is_new AND NOT is_retained) AS reactivated,
           (SELECT count(*) FROM judged AS earlier
            WHERE earlier.month + INTERVAL 1 MONTH = months.month AND NOT earlier.stays) AS lapsed,
           coalesce(sum(spend) FILTER (is_new), 0)::DOUBLE AS new_revenue,
           coalesce(sum(spend) FILTER (NOT is_new), 0)::DOUBLE AS repeat_revenue
    FROM months LEFT JOIN judged ON judged.month = months.month GROUP BY months.month""",
)
