-- Whether each of the two strict loads takes the extract.
SELECT unique_records AND (SELECT count(*) = count(DISTINCT tx_id) FROM transactions_clean_lexical)
       AND NOT EXISTS (FROM bad_values WHERE origin = 'extract' AND rule <> 'number_too_large') AS by_rebuild,
       unique_records AND (SELECT count(*) = count(DISTINCT tx_id) FROM transactions_clean)
       AND NOT EXISTS (FROM bad_values WHERE origin = 'extract') AS by_reload
FROM (SELECT count(*) = count(DISTINCT entity || value) AS unique_records FROM record_keys WHERE origin = 'extract')
