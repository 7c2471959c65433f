WITH held AS (
    SELECT customer_id, month_start, coalesce(sum(monthly_12), 0) AS value,
           month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first
    FROM active_months WHERE customer_id IS NOT NULL GROUP BY customer_id, month_start
),
moves AS (
    SELECT month_start, before, value, coalesce(value, 0) - coalesce(before, 0) AS change,
           CASE WHEN is_first THEN 'new' WHEN before IS NULL THEN 'reactivation' WHEN value IS NULL THEN 'churn'
                WHEN change > 0 THEN 'expansion' ELSE 'contraction' END AS kind
    FROM held
    FULL JOIN (SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, value AS before FROM held)
        USING (customer_id, month_start)
),
months AS (
    SELECT month_start, sum(before) AS opening_mrr, sum(change) FILTER (kind = 'new') AS new_mrr,
           sum(change) FILTER (kind = 'reactivation') AS reactivation_mrr,
           sum(change) FILTER (kind = 'expansion') AS expansion_mrr,
           sum(change) FILTER (kind = 'contraction') AS contraction_mrr,
           sum(change) FILTER (kind = 'churn') AS churn_mrr, sum(value) AS closing_mrr
    FROM (SELECT unnest(generate_series(min(month_start), DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month_start
          FROM held)
    LEFT JOIN moves USING (month_start) GROUP BY month_start
)
SELECT month_start, (coalesce(COLUMNS('.*_mrr'), 0) * (FROM twelfth))::DECIMAL(18, 4) AS "\0" FROM months
