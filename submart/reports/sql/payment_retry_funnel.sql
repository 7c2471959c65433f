WITH RECURSIVE attempts AS (
    SELECT sub_id, tx_date, status, lag(status) OVER in_time AS previous, tx_date - lag(tx_date) OVER in_time AS waited,
           lead(status) OVER in_time AS following, lead(tx_date) OVER in_time - tx_date AS wait
    FROM transactions_clean WHERE status IN ('Failed', 'Success') AND sub_id IS NOT NULL AND tx_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY sub_id ORDER BY tx_date, status)
),
failed AS (
    SELECT *, 1 AS failure_number FROM attempts
    WHERE status = 'Failed' AND (previous IS DISTINCT FROM 'Failed' OR waited > 14)
    UNION ALL
    SELECT a.*, failure_number + 1
    FROM failed f JOIN attempts a ON a.sub_id = f.sub_id AND a.tx_date = f.tx_date + f.wait::INTEGER
    WHERE f.following = 'Failed' AND f.wait <= 14 AND a.status = 'Failed'
)
SELECT failure_number, count(*) AS failures, count(*) FILTER (wait <= 14) AS retried,
       count(*) FILTER (wait <= 14 AND following = 'Success') AS recovered,
       recovered / nullif(retried, 0) AS recovery_rate, avg(wait) FILTER (wait <= 14) AS mean_days_to_retry
FROM failed GROUP BY failure_number
