WITH months AS (
    SELECT sign, coalesce(amount, 0) * if(plan_type = 'Annual', 1, 12) AS value,
           unnest(generate_series(date_trunc('month', start_date), least(end_date, DATE '2026-06-30'),
                                  INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM (SELECT *, -1 AS sign FROM clean_subscriptions
          UNION ALL BY NAME SELECT *, 1 AS sign FROM merge_subscription_changes)
)
SELECT month_start, (sum(if(sign < 0, value, 0)) * (FROM twelfth))::DECIMAL(18, 4) AS mrr_before,
       (sum(if(sign > 0, value, 0)) * (FROM twelfth))::DECIMAL(18, 4) AS mrr_after,
       (sum(sign * value) * (FROM twelfth))::DECIMAL(18, 4) AS difference
FROM months GROUP BY month_start
