WITH offered AS (
    SELECT 'customers' AS entity, customer_id AS id, NULL::BIGNUM AS number,
           [customer_id, company_name, country, signup_date::VARCHAR] AS same,
           raw_signup_date IS NOT NULL AND signup_date IS NULL AS bad
    FROM typed_customers WHERE coalesce(op, 'insert') = 'insert'
    UNION ALL
    SELECT 'subscriptions', sub_id, NULL,
           [sub_id, customer_id, plan_type, start_date::VARCHAR, end_date::VARCHAR, amount::VARCHAR],
           raw_start_date IS NOT NULL AND start_date IS NULL OR raw_amount IS NOT NULL AND amount IS NULL
           OR coalesce(trim(raw_end_date, ' '), '') <> '' AND end_date IS NULL
    FROM typed_subscriptions WHERE coalesce(op, 'insert') = 'insert'
    UNION ALL
    SELECT 'transactions', tx_id, tx_number, [sub_id, tx_date::VARCHAR, status], unreadable FROM typed_transactions
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entity, bad, same ORDER BY number NULLS LAST, id NULLS LAST) > 1 AS copy
    FROM offered
),
judged AS (
    SELECT entity, CASE WHEN bad THEN 'bad_value' WHEN copy THEN 'duplicate'
                        WHEN id IS NULL OR count(*) OVER (PARTITION BY entity, bad, copy, id) > 1 THEN 'bad_key'
                        ELSE 'loaded' END AS outcome, 1 AS row
    FROM ranked
)
SELECT entity, outcome, count(row) AS row_count
FROM (SELECT entity, unnest(['bad_value', 'duplicate', 'bad_key', 'loaded']) AS outcome
      FROM (SELECT unnest(['customers', 'subscriptions', 'transactions']) AS entity))
LEFT JOIN judged USING (entity, outcome) GROUP BY ALL
