"""DuckDB reference SQL for the exact RFM queries."""

from tillwise.queries import common_sql as sql

_ALL_SCORES = f"SELECT {sql.RFM_COLUMNS} FROM scores"

RFM_SCORES = sql.build_statement(sql.METRICS, sql.SCORES, _ALL_SCORES)

RFM_SCORES_FROM_ORDERS = sql.build_statement(
    """lines AS (
        SELECT l_orderkey AS invoice_id, try_cast(l_quantity AS DECIMAL(14, 4)) AS quantity,
               try_cast(p_retailprice AS DECIMAL(14, 4)) AS unit_price, o_orderdate AS invoice_ts,
               o_custkey AS customer_id, n_name AS country
        FROM lineitem
        JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
        JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey)""",
    sql.clean("lines", total="quantity::DECIMAL(20, 4) * unit_price"),
    sql.measures(),
    sql.SCORES,
    _ALL_SCORES,
)

RFM_SCORES_FROM_EVENTS = sql.build_statement(
    """purchases AS (
        SELECT user_id AS customer_id, event_id AS invoice_id, ts AS invoice_ts,
               value, try_cast(value AS DECIMAL(14, 4)) AS price,
               coalesce(price::DOUBLE = value, false) AS is_price
        FROM events
        WHERE event_type = 'purchase' AND user_id IS NOT NULL AND value > 0 AND isfinite(value))""",
    sql.measures(
        "purchases", spend="sum(if(is_price, price, 0)) + sum(if(is_price, 0, value))"
    ),
    sql.SCORES,
    _ALL_SCORES,
)

RFM_QUINTILE_EDGES = sql.build_statement(
    sql.METRICS,
    """stacked AS (
        UNPIVOT (SELECT recency::DOUBLE AS recency, frequency::DOUBLE AS frequency,
                        monetary::DOUBLE AS monetary FROM measures)
        ON recency, frequency, monetary INTO NAME measure VALUE amount)""",
    """
    SELECT measure, unnest(range(6))::INTEGER AS edge,
           unnest(quantile_cont(amount, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS value
    FROM stacked GROUP BY measure""",
)

RFM_CODE_SUMMARY = sql.build_statement(
    sql.METRICS,
    sql.SCORES,
    """
    SELECT rfm_code, count(*) AS customers, sum(monetary)::DOUBLE AS revenue,
           avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
           avg(monetary)::DOUBLE AS avg_monetary,
           revenue / (sum(sum(monetary)) OVER ())::DOUBLE AS revenue_share
    FROM scores WHERE rfm_code IS NOT NULL GROUP BY rfm_code""",
)

RFM_MONTHLY_HISTORY = sql.build_statement(
    sql.HISTORY,
    sql.SCORES,
    f"SELECT population AS as_of_month, {sql.RFM_COLUMNS}, churned FROM scores",
)

HIGH_VALUE_GOING_COLD = sql.build_statement(
    sql.METRICS,
    sql.SCORES,
    """
    SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
           91 - recency AS days_to_churn,
           row_number() OVER (ORDER BY scores.monetary DESC, customer_id) AS priority
    FROM scores WHERE m_score = 5 AND recency > 30 AND recency <= 90""",
)

CUSTOMER_PROFILE = sql.build_statement(
    sql.PROFILES,
    """
    SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary, rfm_code, segment,
           churned, first_ts, last_ts, cohort_month, country, top_product
    FROM profiles""",
)
