WITH paid AS (
    SELECT customer_id, date_trunc('month', tx_date)::DATE AS month_start, sum(amount) AS spend
    FROM merged_transactions JOIN clean_subscriptions USING (sub_id) WHERE status = 'Success' GROUP BY ALL
)
SELECT customer_id, month_start, cash_to_date::DECIMAL(18, 4) AS ltv_before,
       (sum(coalesce(spend, 0)) OVER (PARTITION BY customer_id ORDER BY month_start))::DECIMAL(18, 4) AS ltv_after
FROM running_values LEFT JOIN paid USING (customer_id, month_start) QUALIFY ltv_before <> ltv_after
