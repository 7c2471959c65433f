WITH held AS (
    SELECT customer_id, month_start, sum(monthly_12) AS value FROM active_months WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, count(*) AS base_customers, count(*) FILTER (value > 0) AS retained_customers,
       (sum(base) * (FROM twelfth))::DECIMAL(18, 4) AS base_mrr, sum(greatest(value, 0)) / sum(base) AS net_retention,
       sum(least(greatest(value, 0), base)) / sum(base) AS gross_retention
FROM (SELECT customer_id, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, value AS base FROM held WHERE value > 0)
LEFT JOIN held USING (customer_id, month_start)
WHERE month_start <= DATE '2026-06-01' GROUP BY month_start
