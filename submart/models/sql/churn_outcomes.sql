-- The customers that the churn model is tested on, and what became of them.
SELECT customer_id, count(*) FILTER (DATE '2026-06-30' BETWEEN start_date AND last_day) = 0 AS churned
FROM (SELECT *, coalesce(end_date, 'infinity') AS last_day FROM clean_subscriptions)
SEMI JOIN clean_customers USING (customer_id)
GROUP BY customer_id HAVING bool_or(DATE '2025-12-31' BETWEEN start_date AND last_day)
