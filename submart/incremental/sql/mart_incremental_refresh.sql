WITH s AS (SELECT *, 'before' AS side FROM clean_subscriptions
           UNION ALL BY NAME SELECT *, 'after' AS side FROM merge_subscription_changes),
c AS (SELECT *, 'before' AS side FROM clean_customers
      UNION ALL BY NAME SELECT *, 'after' AS side FROM merge_customer_changes),
t AS (SELECT *, 'before' AS side FROM transactions_clean UNION ALL SELECT *, 'after' FROM merged_transactions),
marts AS (
    SELECT side, sub_id, company_name, country,
           (coalesce(end_date, DATE '2026-09-30') - start_date)::INTEGER AS subscription_duration_days,
           count(*) FILTER (status = 'Success' AND tx_date BETWEEN start_date AND coalesce(end_date, 'infinity'))
               AS total_successful_payments
    FROM s LEFT JOIN c USING (side, customer_id) LEFT JOIN t USING (side, sub_id) GROUP BY ALL
),
before AS (SELECT * EXCLUDE (side) FROM marts WHERE side = 'before'),
after AS (SELECT * EXCLUDE (side) FROM marts WHERE side = 'after')
SELECT sub_id, if(sub_id IN (SELECT sub_id FROM before), 'updated', 'inserted') AS action, * EXCLUDE (sub_id)
FROM (FROM after EXCEPT FROM before)
UNION ALL
SELECT sub_id, 'deleted', * EXCLUDE (sub_id) FROM before ANTI JOIN after USING (sub_id)
