WITH marked AS (
    SELECT *, lag(received_at) OVER (PARTITION BY sub_id ORDER BY received_at) AS previous,
           coalesce(epoch_us(received_at) - epoch_us(previous) > 30 * 60 * 1000000, true) AS begins
    FROM typed_feed WHERE sub_id IS NOT NULL
)
SELECT sub_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS deliveries, count(*) FILTER (status = 'Failed') AS failures
FROM (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY sub_id ORDER BY received_at) AS burst FROM marked)
GROUP BY sub_id, burst HAVING count(*) > 1
