WITH first_attempt AS (
    SELECT if(by_reload, 'loaded', 'stopped') AS outcome,
           if(by_reload, [(SELECT count(*) FROM clean_customers), (SELECT count(*) FROM clean_subscriptions),
                          (SELECT count(*) FROM transactions_clean), (SELECT count(*) FROM findings)],
              [0, 0, 0, 0]) AS counts
    FROM extract_accepted
),
c AS (FROM typed_customers WHERE coalesce(op, 'insert') = 'insert'),
s AS (FROM typed_subscriptions WHERE coalesce(op, 'insert') = 'insert'),
t AS (SELECT DISTINCT sub_id, tx_date, status FROM typed_transactions),
attempts AS (
    SELECT 1 AS attempt, * FROM first_attempt
    UNION ALL SELECT 2, 'stopped', counts FROM first_attempt WHERE EXISTS (FROM load_blockers)
    UNION ALL
    SELECT 2, 'loaded',
           [(SELECT count(*) FROM c), (SELECT count(*) FROM s), (SELECT count(*) FROM t),
            (SELECT count(*) FROM s WHERE start_date > end_date)
            + (SELECT count(*) FROM s ANTI JOIN c USING (customer_id))
            + (SELECT count(*) FROM t LEFT JOIN s ON s.sub_id = t.sub_id
               WHERE s.sub_id IS NULL OR tx_date NOT BETWEEN start_date AND end_date)]
    WHERE NOT EXISTS (FROM load_blockers)
)
SELECT attempt, outcome, counts[1] AS customers, counts[2] AS subscriptions, counts[3] AS transactions,
       counts[4] AS issues
FROM attempts
