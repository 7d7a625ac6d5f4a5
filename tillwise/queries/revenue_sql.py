"""DuckDB reference SQL for the exact revenue queries."""

from tillwise.queries import common_sql as sql

OVERVIEW_KPIS = sql.build_statement(
    sql.CLEAN,
    """invoices AS (
        SELECT sum(line_total) AS value FROM clean
        WHERE invoice_id IS NOT NULL GROUP BY invoice_id)""",
    """
    SELECT count(DISTINCT customer_id) AS customers,
           coalesce(sum(line_total), 0)::DOUBLE AS revenue,
           count(DISTINCT invoice_id) AS invoices,
           (SELECT avg(value)::DOUBLE FROM invoices) AS avg_order_value,
           min(invoice_ts)::DATE AS first_date, max(invoice_ts)::DATE AS last_date
    FROM clean""",
)

TOP_COUNTRIES = sql.build_statement(
    sql.CLEAN,
    """
    SELECT row_number() OVER (ORDER BY sum(line_total) DESC, country)::INTEGER AS revenue_rank,
           country, sum(line_total)::DOUBLE AS revenue
    FROM clean WHERE country IS NOT NULL GROUP BY country QUALIFY revenue_rank <= 10""",
)

MONTHLY_REVENUE = sql.build_statement(
    sql.CLEAN,
    sql.MONTHS,
    """
    SELECT month, coalesce(sum(line_total), 0)::DOUBLE AS revenue
    FROM months LEFT JOIN clean ON month = date_trunc('month', invoice_ts) GROUP BY month""",
)

COUNTRY_MONTH_KPIS = sql.build_statement(
    sql.CLEAN,
    "dated AS (SELECT *, date_trunc('month', invoice_ts)::DATE AS month FROM clean)",
    """levels AS (
        SELECT 'country_month' AS level, * FROM dated
        WHERE country IS NOT NULL AND month IS NOT NULL
        UNION ALL SELECT 'country', * REPLACE (NULL AS month) FROM dated WHERE country IS NOT NULL
        UNION ALL SELECT 'month', * REPLACE (NULL AS country) FROM dated WHERE month IS NOT NULL
        UNION ALL SELECT 'all', * REPLACE (NULL AS country, NULL AS month) FROM dated)""",
    """
    SELECT level, country, month, count(DISTINCT customer_id) AS customers,
           count(DISTINCT invoice_id) AS invoices, sum(line_total)::DOUBLE AS revenue,
           (sum(line_total) FILTER (invoice_id IS NOT NULL))::DOUBLE / invoices AS avg_order_value
    FROM levels GROUP BY level, country, month""",
)

REVENUE_CONCENTRATION = sql.build_statement(
    sql.METRICS,
    """
    SELECT top_percent, count(*) AS customers, sum(monetary)::DOUBLE AS revenue,
           min(monetary)::DOUBLE AS min_spend,
           (sum(sum(monetary)) OVER (ORDER BY top_percent))::DOUBLE
               / (sum(sum(monetary)) OVER ())::DOUBLE AS cumulative_share
    FROM (
        SELECT monetary, ceil(100 * row_number() OVER (ORDER BY monetary DESC, customer_id)
                              / count(*) OVER ())::INTEGER AS top_percent
        FROM measures)
    GROUP BY top_percent""",
)
