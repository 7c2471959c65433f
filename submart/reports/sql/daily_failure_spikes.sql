WITH days AS (
    SELECT tx_date, count(*) AS attempts, count(*) FILTER (status = 'Failed') AS failed
    FROM transactions_clean WHERE status IN ('Success', 'Failed') AND tx_date IS NOT NULL GROUP BY tx_date
)
SELECT d.*, d.failed / d.attempts AS failure_rate, sum(b.failed) / sum(b.attempts) AS baseline_rate,
       coalesce(d.failed * sum(b.attempts) > 2 * sum(b.failed) * d.attempts, false) AS is_spike
FROM days d LEFT JOIN days b ON b.tx_date BETWEEN d.tx_date - 28 AND d.tx_date - 1
GROUP BY d.tx_date, d.attempts, d.failed
