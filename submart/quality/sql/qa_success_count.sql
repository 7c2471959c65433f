WITH due AS (SELECT sub_id, count(*) AS n FROM due_dates WHERE due_date <= DATE '2026-06-30' GROUP BY sub_id)
SELECT sub_id, total_successful_payments AS counted,
       count(*) FILTER (t.status = 'Success') - counted AS success_left_out,
       count(*) FILTER (t.status = 'Failed') AS failed, count(*) FILTER (t.status = 'Refunded') AS refunded,
       coalesce(n, 0) AS expected, if(counted = expected, 'PASS', 'FAIL') AS status
FROM dm_sales_performance LEFT JOIN due USING (sub_id) LEFT JOIN transactions_clean t USING (sub_id)
GROUP BY sub_id, total_successful_payments, n
