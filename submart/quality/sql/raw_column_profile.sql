WITH columns AS (
    SELECT 'customers' AS entity, column_name FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'subscriptions', column_name FROM (DESCRIBE raw_subscriptions)
    UNION ALL SELECT 'transactions', column_name FROM (DESCRIBE raw_transactions)
),
cells AS (
    SELECT 'customers' AS entity, * FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'subscriptions', * FROM raw_subscriptions UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transactions', * FROM raw_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
read AS (
    SELECT *, 1 AS row, trim(value, ' ') AS text,
           if(suffix(column_name, '_date') AND regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001',
              try_cast(text AS DATE), NULL) AS day
    FROM cells
)
SELECT entity, column_name, count(row) AS row_count, count(row) - count(value) AS null_count,
       count(*) FILTER (text = '') AS blank_count, count(*) FILTER (text <> '' AND text <> value) AS padded_count,
       count(DISTINCT nullif(text, '')) AS distinct_count, max(length(value))::INTEGER AS max_length,
       min(day) AS min_date, max(day) AS max_date
FROM columns LEFT JOIN read USING (entity, column_name) GROUP BY ALL
