-- Every raw and delivered transaction, typed. `origin` tells the extract from the deliveries.
SELECT origin, delivery_id, received_at, tx_date AS raw_tx_date, tx_id,
       nullif(regexp_replace(tx_id, '[^0-9]', '', 'g'), '')::BIGNUM AS tx_number,
       trim(sub_id, ' ') AS sub_id, trim(status, ' ') AS status,
       try_cast(regexp_extract(tx_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS any_tx_date,
       if(year(any_tx_date) > 0, any_tx_date, NULL) AS tx_date,
       raw_tx_date IS NOT NULL AND coalesce(year(any_tx_date), 0) = 0 AS unreadable
FROM (SELECT 'extract' AS origin, * FROM raw_transactions
      UNION ALL BY NAME SELECT 'delivery' AS origin, * FROM raw_transaction_feed)
