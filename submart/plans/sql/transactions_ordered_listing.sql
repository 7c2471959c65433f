SELECT row_number() OVER (ORDER BY sub_id NULLS LAST, tx_date NULLS LAST, tx_id NULLS LAST,
                          status NULLS LAST) AS position, *
FROM transactions_clean
