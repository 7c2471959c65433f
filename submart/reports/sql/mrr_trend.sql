WITH months AS (
    SELECT month_start, count(sub_id) AS subscriptions, count(DISTINCT customer_id) AS customers,
           coalesce(sum(monthly_12), 0) AS yearly
    FROM (SELECT unnest(generate_series(min(month_start), DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month_start
          FROM active_months)
    LEFT JOIN active_months USING (month_start) GROUP BY month_start
)
SELECT month_start, subscriptions, customers, (yearly * (FROM twelfth))::DECIMAL(18, 4) AS mrr,
       yearly::DECIMAL(18, 4) AS arr,
       yearly / nullif(lag(yearly) OVER in_time, 0) - 1 AS month_growth,
       yearly / nullif(lag(yearly, 12) OVER in_time, 0) - 1 AS year_growth
FROM months WINDOW in_time AS (ORDER BY month_start)
