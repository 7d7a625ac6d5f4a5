"""DuckDB SQL equivalents of the segment queries that do not fit a model."""

from tillwise.queries import common_sql as sql


def _z_score(column: str) -> str:
    stddev = f"nullif(stddev_pop({column}) OVER (), 0)"
    return f"coalesce(({column}::DOUBLE - avg({column}) OVER ()) / {stddev}, 0) AS z_{column}"


def _mean_rank(sort_key: str) -> str:
    return f"rank() OVER (ORDER BY {sort_key}) + (count(*) OVER (PARTITION BY {sort_key}) - 1) / 2"


SCALED_RFM = sql.build_statement(
    sql.METRICS,
    f"""
    SELECT customer_id, {_z_score("recency")}, {_z_score("frequency")}, {_z_score("monetary")}
    FROM measures WHERE recency IS NOT NULL""",
)

FROZEN_SEGMENT_ASSIGNMENT = sql.build_statement(
    sql.METRICS,
    sql.SEGMENTS,
    """
    SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary, cluster, segment, distance
    FROM segments""",
)

SEGMENT_NAMES = sql.build_statement(
    sql.METRICS,
    sql.SEGMENTS,
    f"""ranked AS (
        SELECT *, {_mean_rank("avg_recency")} AS r_rank, {_mean_rank("-avg_frequency")} AS f_rank,
               {_mean_rank("-avg_monetary")} AS m_rank
        FROM (
            SELECT cluster, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
                   avg(monetary)::DOUBLE AS avg_monetary
            FROM segments WHERE cluster IS NOT NULL GROUP BY cluster))""",
    "champions AS (SELECT cluster FROM ranked ORDER BY r_rank + f_rank + m_rank, cluster LIMIT 1)",
    """at_risk AS (
        SELECT cluster FROM ranked WHERE cluster NOT IN (FROM champions)
        ORDER BY m_rank - r_rank, cluster LIMIT 1)""",
    """lost AS (
        SELECT cluster FROM ranked WHERE cluster NOT IN (FROM champions UNION FROM at_risk)
        ORDER BY f_rank + m_rank - r_rank DESC, cluster LIMIT 1)""",
    """
    SELECT *, CASE cluster WHEN (FROM champions) THEN 'Champions' WHEN (FROM at_risk) THEN 'At Risk'
                           WHEN (FROM lost) THEN 'Lost' ELSE 'Promising' END AS segment
    FROM ranked""",
)

SEGMENT_SUMMARY = sql.build_statement(
    sql.METRICS,
    sql.SEGMENTS,
    """
    SELECT segment, count(*) AS customers, sum(monetary)::DOUBLE AS revenue,
           revenue / customers AS revenue_per_customer,
           round_even(sum(recency)::DOUBLE / customers * 100, 0) / 100 AS avg_recency,
           round_even(sum(frequency)::DOUBLE / customers * 100, 0) / 100 AS avg_frequency,
           round_even(revenue / customers * 100, 0) / 100 AS avg_monetary,
           row_number() OVER (ORDER BY count(*) DESC, segment)::INTEGER AS size_rank
    FROM segments WHERE segment IS NOT NULL GROUP BY segment""",
)

SEGMENT_MIGRATION = sql.build_statement(
    sql.HISTORY,
    sql.SEGMENTS,
    """
    SELECT as_of_month, from_segment, to_segment, count(*) AS customers,
           sum(monetary)::DOUBLE AS monetary
    FROM (
        SELECT population AS as_of_month, segment AS to_segment, monetary,
               lag(segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY population)
                   AS from_segment
        FROM segments)
    GROUP BY ALL""",
)

WIN_BACK_LIST = sql.build_statement(
    sql.METRICS,
    sql.SEGMENTS,
    """
    SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
           row_number() OVER by_spend AS priority,
           (sum(monetary) OVER by_spend)::DOUBLE / (sum(monetary) OVER ())::DOUBLE
               AS cumulative_share
    FROM segments WHERE segment = 'At Risk'
    WINDOW by_spend AS (ORDER BY segments.monetary DESC, customer_id)""",
)

SEGMENT_OUTCOMES = sql.build_statement(
    sql.METRICS,
    sql.SEGMENTS,
    sql.VALID_POSTED,
    """later AS (
        SELECT customer_id, sum(line_total) AS spend FROM valid_posted
        WHERE invoice_ts > (SELECT max(last_ts) FROM measures)
          AND invoice_ts <= (SELECT max(last_ts) + INTERVAL 90 DAY FROM measures)
        GROUP BY customer_id)""",
    """
    SELECT segment, count(*) AS customers, count(spend) AS came_back,
           came_back / customers AS comeback_rate, coalesce(sum(spend), 0)::DOUBLE AS later_spend,
           later_spend / customers AS spend_per_customer
    FROM segments LEFT JOIN later USING (customer_id) WHERE segment IS NOT NULL GROUP BY segment""",
)
