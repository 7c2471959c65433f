SELECT customer_id, count(*) FILTER (is_new) AS new_payments,
       coalesce(sum(amount) FILTER (is_new), 0)::DECIMAL(18, 4) AS new_spend,
       coalesce(sum(amount), 0)::DECIMAL(18, 4) AS cumulative_ltv
FROM (SELECT sub_id, tx_date, bool_and(origin = 'delivery') AS is_new FROM typed_transactions WHERE status = 'Success'
      GROUP BY ALL)
JOIN clean_subscriptions USING (sub_id) JOIN clean_customers USING (customer_id)
WHERE tx_date BETWEEN date_trunc('month', signup_date) AND DATE '2026-09-30'
GROUP BY customer_id HAVING new_payments > 0
