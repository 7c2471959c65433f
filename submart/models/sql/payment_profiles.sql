-- The figures by which customers are put into segments.
SELECT customer_id, count(*) FILTER (status = 'Success') AS successes, count(*) FILTER (status = 'Failed') AS failures,
       coalesce(sum(amount) FILTER (status = 'Success'), 0)::DECIMAL(18, 4) AS spend
FROM clean_customers LEFT JOIN clean_subscriptions USING (customer_id) LEFT JOIN transactions_clean USING (sub_id)
GROUP BY customer_id
