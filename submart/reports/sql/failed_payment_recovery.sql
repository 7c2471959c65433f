WITH failures AS (
    SELECT f.sub_id, f.tx_date AS failed_on, min(s.tx_date) AS recovered_on
    FROM transactions_clean f
    LEFT JOIN transactions_clean s
        ON s.sub_id = f.sub_id AND s.status = 'Success' AND s.tx_date BETWEEN f.tx_date AND f.tx_date + 14
    WHERE f.status = 'Failed' AND f.sub_id IS NOT NULL AND f.tx_date IS NOT NULL GROUP BY ALL
)
SELECT f.*, (f.recovered_on - f.failed_on)::INTEGER AS days_to_recover, count(l.failed_on) AS later_failures
FROM failures f
LEFT JOIN failures l ON l.sub_id = f.sub_id AND l.failed_on > f.failed_on
    AND l.failed_on <= coalesce(f.recovered_on, f.failed_on + 14)
GROUP BY ALL
