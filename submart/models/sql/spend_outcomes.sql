-- The customers that the spend model is tested on, with their spend in the year before and after its cut-off.
SELECT customer_id,
       coalesce(sum(amount) FILTER (tx_date BETWEEN '2024-07-01' AND '2025-06-30'), 0)::DECIMAL(18, 4) AS past_spend,
       coalesce(sum(amount) FILTER (tx_date BETWEEN '2025-07-01' AND '2026-06-30'), 0)::DECIMAL(18, 4) AS actual_spend
FROM clean_customers LEFT JOIN priced_payments USING (customer_id)
WHERE signup_date <= DATE '2025-06-30' GROUP BY customer_id
