WITH events AS (
    SELECT *, if(trim(op, ' ') = 'delete', NULL, [company_name, country, signup_date::VARCHAR]) AS state
    FROM (FROM clean_customers
          UNION ALL BY NAME FROM typed_customers WHERE origin = 'delivery' AND customer_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
),
effective AS (
    FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, (count(state) OVER in_time)::INTEGER AS version, company_name, country, signup_date,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM effective WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) QUALIFY state IS NOT NULL
