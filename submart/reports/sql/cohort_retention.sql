SELECT cohort_month, datediff('month', cohort_month, month_start)::INTEGER AS months_since_signup,
       count(*) AS cohort_size, count(active) AS active_customers, active_customers / cohort_size AS retention
FROM customer_calendar
LEFT JOIN (SELECT DISTINCT customer_id, month_start, true AS active FROM active_months) USING (customer_id, month_start)
GROUP BY cohort_month, month_start
