WITH arrivals AS (
    SELECT ((min(received_at) AT TIME ZONE 'UTC')::DATE - tx_date)::INTEGER AS days_late
    FROM typed_transactions WHERE status = 'Success' AND sub_id IS NOT NULL AND tx_date IS NOT NULL
    GROUP BY sub_id, tx_date HAVING bool_and(origin = 'delivery')
)
SELECT days_late, count(*) AS payments,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
FROM arrivals GROUP BY days_late
