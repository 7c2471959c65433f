SELECT entity, column_name, rule, value, count(*) AS row_count FROM bad_values GROUP BY ALL
UNION ALL
SELECT entity, column_name, if(value IS NULL, 'null_key', 'repeated_key'), value, count(*)
FROM (SELECT entity, column_name, value FROM record_keys
      UNION ALL
      SELECT 'transactions', 'tx_id', first(tx_id ORDER BY tx_number NULLS LAST, tx_id NULLS LAST)
      FROM typed_transactions GROUP BY sub_id, tx_date, status)
GROUP BY entity, column_name, value HAVING value IS NULL OR count(*) > 1
