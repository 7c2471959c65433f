SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS deliveries,
       count(*) FILTER (status = 'Success') AS successes, count(*) FILTER (status = 'Failed') AS failures,
       count(*) FILTER (status = 'Refunded') AS refunds, count(*) - count(tx_date) AS undated,
       count(*) FILTER ((received_at AT TIME ZONE 'UTC')::DATE - tx_date > 7) AS late
FROM typed_feed GROUP BY ALL
