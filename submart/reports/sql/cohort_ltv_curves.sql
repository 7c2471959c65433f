SELECT cohort_month, datediff('month', cohort_month, month_start)::INTEGER AS months_since_signup,
       count(*) AS cohort_size, sum(cash)::DECIMAL(18, 4) AS spend,
       sum(cash_to_date)::DECIMAL(18, 4) AS cumulative_spend, avg(cash_to_date) AS average_ltv
FROM running_values GROUP BY cohort_month, month_start
