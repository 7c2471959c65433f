WITH waits AS (
    SELECT customer_id, signup_date, min(tx_date) FILTER (tx_date <= DATE '2026-06-30') - signup_date AS days
    FROM clean_customers LEFT JOIN priced_payments USING (customer_id)
    WHERE signup_date <= DATE '2026-06-30' GROUP BY customer_id, signup_date
)
SELECT date_trunc('month', signup_date)::DATE AS cohort_month, count(*) AS cohort_size,
       count(days) AS paying_customers, count(*) FILTER (days <= 30) AS paid_within_30_days,
       median(days) AS median_days_to_pay
FROM waits GROUP BY ALL
