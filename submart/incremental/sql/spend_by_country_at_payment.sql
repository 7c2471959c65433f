WITH arrived AS (
    SELECT sub_id, tx_date, customer_id, amount, min(received_at) AS received_at
    FROM typed_feed JOIN clean_subscriptions USING (sub_id) WHERE status = 'Success' AND tx_date IS NOT NULL
    GROUP BY ALL
),
located AS (
    SELECT tx_date, amount,
           CASE WHEN l.change_id IS NULL THEN c.country WHEN trim(l.op, ' ') <> 'delete' THEN l.country END AS country
    FROM arrived a LEFT JOIN clean_customers c USING (customer_id)
    LEFT JOIN typed_customers l ON l.customer_id = a.customer_id AND l.changed_at <= a.received_at
    QUALIFY row_number() OVER (PARTITION BY sub_id, tx_date ORDER BY l.changed_at DESC, l.change_id DESC) = 1
)
SELECT country, date_trunc('month', tx_date)::DATE AS month_start, count(*) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(18, 4) AS spend
FROM located GROUP BY ALL
