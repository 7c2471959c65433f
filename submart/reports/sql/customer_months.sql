SELECT customer_id, company_name, month_start,
       datediff('month', cohort_month, month_start)::INTEGER AS months_since_signup
FROM customer_calendar
