WITH unknown AS (
    SELECT sub_id, count(*) AS transactions, count(*) FILTER (status = 'Success') AS successful,
           min(tx_date) AS first_tx_date, max(tx_date) AS last_tx_date
    FROM transactions_clean ANTI JOIN clean_subscriptions USING (sub_id) GROUP BY sub_id
)
SELECT unknown.*, if(count(known.sub_id) = 1, min(known.sub_id), NULL) AS likely_sub_id
FROM unknown
LEFT JOIN clean_subscriptions known
    ON nullif(upper(regexp_replace(unknown.sub_id, '[^A-Za-z0-9]', '', 'g')), '')
        = upper(regexp_replace(known.sub_id, '[^A-Za-z0-9]', '', 'g'))
GROUP BY 1, 2, 3, 4, 5
