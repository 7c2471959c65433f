WITH ended AS (
    SELECT date_trunc('month', e.end_date)::DATE AS end_month,
           if(e.plan_type = 'Annual', 'Annual', 'Monthly') AS from_plan,
           n.sub_id IS NOT NULL AS renewed,
           CASE WHEN n.plan_type = 'Annual' THEN 'Annual' WHEN renewed THEN 'Monthly' END AS to_plan,
           coalesce(e.monthly_12, 0) AS before, coalesce(n.monthly_12, 0) AS after
    FROM service_periods e LEFT JOIN service_periods n
        ON n.customer_id = e.customer_id AND n.start_date BETWEEN e.end_date + 1 AND e.end_date + 30
    WHERE e.end_date <= DATE '2026-05-31'
    QUALIFY row_number() OVER (PARTITION BY e.sub_id ORDER BY n.start_date, n.sub_id) = 1
)
SELECT end_month, from_plan, renewed, to_plan, count(*) AS subscriptions,
       (sum(before) * (FROM twelfth))::DECIMAL(18, 4) AS mrr_before,
       (sum(after) * (FROM twelfth))::DECIMAL(18, 4) AS mrr_after
FROM ended GROUP BY ALL
