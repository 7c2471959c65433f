-- One row per customer and month since its signup.
SELECT *, date_trunc('month', signup_date)::DATE AS cohort_month,
       unnest(generate_series(date_trunc('month', signup_date), DATE '2026-06-01',
                              INTERVAL 1 MONTH))::DATE AS month_start
FROM clean_customers
