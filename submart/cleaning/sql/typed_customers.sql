-- Every raw and logged customer row, typed. `origin` tells the extract from the deliveries.
SELECT origin, change_id, changed_at, op, signup_date AS raw_signup_date,
       trim(customer_id, ' ') AS customer_id, trim(company_name, ' ') AS company_name,
       trim(country, ' ') AS country,
       try_cast(regexp_extract(signup_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS any_signup_date,
       if(year(any_signup_date) > 0, any_signup_date, NULL) AS signup_date
FROM (SELECT 'extract' AS origin, * FROM raw_customers
      UNION ALL BY NAME SELECT 'delivery' AS origin, * FROM raw_customer_changes)
