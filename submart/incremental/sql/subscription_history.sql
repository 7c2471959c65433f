WITH events AS (
    SELECT *, if(trim(op, ' ') = 'delete', NULL,
                 [customer_id, plan_type, start_date::VARCHAR, end_date::VARCHAR, amount::VARCHAR]) AS state
    FROM (FROM clean_subscriptions
          UNION ALL BY NAME FROM typed_subscriptions WHERE origin = 'delivery' AND sub_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY sub_id, changed_at ORDER BY change_id DESC) = 1
),
effective AS (
    FROM events QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sub_id ORDER BY changed_at NULLS FIRST)
)
SELECT sub_id, (count(state) OVER in_time)::INTEGER AS version, customer_id, plan_type, start_date, end_date, amount,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM effective WINDOW in_time AS (PARTITION BY sub_id ORDER BY changed_at NULLS FIRST) QUALIFY state IS NOT NULL
