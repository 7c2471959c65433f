-- Every raw and logged subscription row, typed. `origin` tells the extract from the deliveries.
SELECT origin, change_id, changed_at, op,
       start_date AS raw_start_date, end_date AS raw_end_date, amount AS raw_amount,
       trim(sub_id, ' ') AS sub_id, trim(customer_id, ' ') AS customer_id, trim(plan_type, ' ') AS plan_type,
       try_cast(regexp_extract(start_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS any_start_date,
       try_cast(regexp_extract(end_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS any_end_date,
       if(year(any_start_date) > 0, any_start_date, NULL) AS start_date,
       if(year(any_end_date) > 0, any_end_date, NULL) AS end_date,
       try_cast(regexp_extract(amount, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(12, 2)) AS amount
FROM (SELECT 'extract' AS origin, * FROM raw_subscriptions
      UNION ALL BY NAME SELECT 'delivery' AS origin, * FROM raw_subscription_changes)
