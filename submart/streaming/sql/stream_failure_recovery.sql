SELECT f.delivery_id, f.sub_id, f.received_at AS failed_at, min(s.received_at) AS recovered_at
FROM typed_feed f
LEFT JOIN typed_feed s ON s.sub_id = f.sub_id AND s.status = 'Success' AND s.received_at > f.received_at
    AND epoch_us(s.received_at) <= epoch_us(f.received_at) + 72 * 3600 * 1000000::BIGINT
WHERE f.status = 'Failed' AND f.sub_id IS NOT NULL GROUP BY ALL
