"""DuckDB reference SQL for the churn queries that do not train a model."""

from tillwise.queries import common_sql as sql

_FEATURES = f"""{sql.METRICS}, {sql.SCORES}, features AS (
    SELECT * FROM scores JOIN (
        SELECT customer_id, count(*) AS lines, count(invoice_id) AS line_count,
               avg(line_total)::DOUBLE AS avg_line_value,
               count(DISTINCT product_id) AS unique_products
        FROM clean GROUP BY customer_id) USING (customer_id))"""

_OUTCOMES = f"""{sql.METRICS}, outcomes AS (
    SELECT recency, customer_id IN (
        SELECT customer_id FROM invoice_feed
        WHERE {sql.IS_VALID} AND invoice_ts > (SELECT max(last_ts) FROM measures)
          AND invoice_ts <= (SELECT max(last_ts) + INTERVAL 90 DAY FROM measures)) AS is_back
    FROM measures WHERE recency IS NOT NULL)"""

CHURN_FEATURES = sql.build_statement(
    _FEATURES,
    f"SELECT {sql.RFM_COLUMNS}, line_count, avg_line_value, unique_products, churned FROM features",
)

CHURN_SUMMARY = sql.build_statement(
    sql.METRICS,
    """
    SELECT count(*) AS customers, count(recency) AS labelled,
           count(*) FILTER (recency > 90) AS churned_customers,
           churned_customers / nullif(labelled, 0) AS churn_rate, 90 AS cutoff_days,
           max(last_ts)::DATE AS last_date
    FROM measures""",
)

CHURN_FEATURE_AUC = sql.build_statement(
    _FEATURES,
    """names AS (
        SELECT unnest(['r_score', 'f_score', 'm_score', 'line_count', 'avg_line_value',
                       'unique_products']) AS feature)""",
    """stacked AS (
        UNPIVOT (
            SELECT * REPLACE ((replace(monetary::VARCHAR, '.', '')::HUGEINT * 200 + lines)
                              // (2 * lines) AS avg_line_value)
            FROM features WHERE churned IS NOT NULL)
        ON r_score, f_score, m_score, line_count, avg_line_value, unique_products
        INTO NAME feature VALUE amount)""",
    """ranked AS (
        SELECT feature, churned, rank() OVER (PARTITION BY feature ORDER BY amount DESC)
               + (count(*) OVER (PARTITION BY feature, amount) - 1) / 2 AS mean_rank
        FROM stacked)""",
    """
    SELECT feature, count(*) FILTER (churned = 1) AS positives,
           count(*) FILTER (churned = 0) AS negatives,
           (sum(mean_rank * churned) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc
    FROM names LEFT JOIN ranked USING (feature) GROUP BY feature""",
)

CHURN_LABEL_BACKTEST = sql.build_statement(
    _OUTCOMES,
    """counts AS (
        SELECT class::INTEGER::VARCHAR AS label,
               (SELECT count(*) FROM outcomes WHERE is_back != class) AS support,
               (SELECT count(*) FROM outcomes WHERE (recency > 90) = class) AS guessed,
               (SELECT count(*) FROM outcomes
                WHERE is_back != class AND (recency > 90) = class) AS hits
        FROM (VALUES (false), (true)) AS classes(class))""",
    """classes AS (
        SELECT *, coalesce(hits / nullif(guessed, 0), 0) AS p,
               coalesce(hits / nullif(support, 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
               support / greatest(sum(support) OVER (), 1) AS share
        FROM counts)""",
    """
    SELECT label, p AS "precision", r AS recall, f1, support FROM classes
    UNION ALL
    SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(support), 1), sum(support)::BIGINT
    FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f1 * share), sum(support)::BIGINT
    FROM classes""",
)

CHURN_CUTOFF_SWEEP = sql.build_statement(
    _OUTCOMES,
    """
    SELECT cutoff_days, count(recency) AS churned_customers,
           count(recency) / (SELECT count(*) FROM outcomes) AS churn_rate,
           count(*) FILTER (is_back) AS came_back,
           count(*) FILTER (NOT is_back)
               / (SELECT nullif(count(*), 0) FROM outcomes WHERE NOT is_back) AS true_positive_rate,
           count(*) FILTER (is_back)
               / (SELECT nullif(count(*), 0) FROM outcomes WHERE is_back) AS false_positive_rate
    FROM (SELECT DISTINCT recency AS cutoff_days FROM outcomes)
    LEFT JOIN outcomes ON recency > cutoff_days GROUP BY cutoff_days""",
)

REORDER_GAP_DISTRIBUTION = sql.build_statement(
    sql.CLEAN,
    """
    SELECT gap_days, count(*) AS gaps, count(DISTINCT customer_id) AS customers,
           sum(count(*)) OVER (ORDER BY gap_days) / sum(count(*)) OVER () AS cumulative_share
    FROM (
        SELECT customer_id,
               (lead(day) OVER (PARTITION BY customer_id ORDER BY day) - day)::INTEGER AS gap_days
        FROM (SELECT DISTINCT customer_id, invoice_ts::DATE AS day FROM clean))
    WHERE gap_days IS NOT NULL GROUP BY gap_days""",
)

CHURN_RATE_BREAKDOWN = sql.build_statement(
    sql.PROFILES,
    """members AS (
        UNPIVOT (
            SELECT churned, monetary, country, cohort_month, segment,
                   f_score::VARCHAR AS f_score, m_score::VARCHAR AS m_score
            FROM profiles WHERE churned IS NOT NULL)
        ON country, cohort_month, segment, f_score, m_score INTO NAME dimension VALUE member)""",
    """
    SELECT dimension, member, count(*) AS customers, sum(churned)::BIGINT AS churned_customers,
           avg(churned) AS churn_rate, sum(monetary * churned)::DOUBLE AS churned_spend
    FROM members GROUP BY ALL""",
)

MONTHLY_CHURN_TREND = sql.build_statement(
    sql.HISTORY,
    """
    SELECT population AS as_of_month, count(*) AS customers,
           count(*) FILTER (recency > 90) AS churned_customers,
           churned_customers / customers AS churn_rate,
           count(*) FILTER (recency > 90 AND recency_before <= 90) AS newly_churned,
           count(*) FILTER (recency <= 90 AND recency_before > 90) AS won_back
    FROM (
        SELECT *, lag(recency, 1, 0) OVER (PARTITION BY customer_id ORDER BY population)
                      AS recency_before
        FROM measures)
    GROUP BY population""",
)
