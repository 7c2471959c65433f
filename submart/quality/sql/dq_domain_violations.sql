WITH cells AS (
    SELECT 'plan_type' AS column_name, trim(plan_type, ' ') AS value, ['Monthly', 'Annual'] AS allowed,
           count(*) OVER () AS table_rows
    FROM raw_subscriptions
    UNION ALL
    SELECT 'status', trim(status, ' '), ['Success', 'Failed', 'Refunded'], count(*) OVER () FROM raw_transactions
)
SELECT column_name, value, count(*) AS row_count, count(*) / table_rows AS share,
       [a FOR a IN allowed IF upper(a) = upper(regexp_replace(value, '[^A-Za-z]', '', 'g'))][1] AS suggestion
FROM cells WHERE value IS NULL OR NOT list_contains(allowed, value) GROUP BY column_name, value, allowed, table_rows
