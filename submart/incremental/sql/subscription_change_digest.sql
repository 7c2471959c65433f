WITH versions AS (
    SELECT *, coalesce(plan_type = 'Annual', false) AS annual, coalesce(amount, 0) * if(annual, 1, 12) AS monthly_12
    FROM subscription_history
),
changes AS (
    SELECT a.valid_from AS changed_at, a.monthly_12 - coalesce(b.monthly_12, 0) AS change_12,
           CASE WHEN b.sub_id IS NULL THEN 'created'
                WHEN a.end_date < coalesce(b.end_date, 'infinity') THEN 'cancelled'
                WHEN b.end_date IS NOT NULL AND a.end_date IS NULL THEN 'reopened'
                WHEN a.end_date > b.end_date THEN 'extended'
                WHEN a.annual <> b.annual THEN 'plan_changed'
                WHEN a.monthly_12 <> b.monthly_12 THEN 'repriced'
                ELSE 'corrected'
           END AS kind
    FROM versions a LEFT JOIN versions b ON b.sub_id = a.sub_id AND b.valid_to = a.valid_from
    UNION ALL
    SELECT valid_to, -monthly_12, 'deleted' FROM versions
    QUALIFY valid_to IS DISTINCT FROM lead(valid_from) OVER (PARTITION BY sub_id ORDER BY version)
)
SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS change_date, kind, count(*) AS changes,
       (sum(change_12) * (FROM twelfth))::DECIMAL(18, 4) AS monthly_price_change
FROM changes WHERE changed_at IS NOT NULL GROUP BY 1, 2
