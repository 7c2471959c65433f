SELECT object, row_count, coalesce(total, 0)::DECIMAL(18, 4) AS total
FROM (FROM object_totals
      UNION ALL SELECT 'transactions_clean', count(*), sum(length(tx_id))::BIGINT FROM transactions_clean
      UNION ALL SELECT 'ltv', count(*), sum(cash)::DECIMAL(18, 4) FROM running_values)
WHERE (SELECT by_reload FROM extract_accepted)
UNION ALL SELECT 'stopped', 0, 0 FROM extract_accepted WHERE NOT by_reload
