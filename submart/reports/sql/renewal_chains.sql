WITH RECURSIVE linked AS (
    SELECT s.sub_id, s.start_date, min(p.sub_id) AS previous_sub_id
    FROM service_periods s
    LEFT JOIN service_periods p ON p.customer_id = s.customer_id AND p.end_date + 1 = s.start_date GROUP BY ALL
),
walked AS (
    SELECT sub_id, previous_sub_id, sub_id AS first_sub_id, 0 AS renewals, start_date AS chain_start
    FROM linked WHERE previous_sub_id IS NULL
    UNION ALL
    SELECT linked.sub_id, linked.previous_sub_id, first_sub_id, renewals + 1, chain_start
    FROM walked JOIN linked ON linked.previous_sub_id = walked.sub_id
)
FROM walked
