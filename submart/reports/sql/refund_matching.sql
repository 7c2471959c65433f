WITH usable AS (FROM transactions_clean WHERE sub_id IS NOT NULL AND tx_date IS NOT NULL)
SELECT r.sub_id, r.tx_date AS refund_date, r.tx_id AS refund_tx_id, p.tx_date AS payment_date, p.tx_id AS payment_tx_id,
       CASE WHEN p.tx_date IS NULL THEN 'no_payment'
            WHEN r.tx_date > min(r.tx_date) OVER (PARTITION BY r.sub_id, p.tx_date) THEN 'repeat'
            ELSE 'matched'
       END AS outcome
FROM (FROM usable WHERE status = 'Refunded') r
ASOF LEFT JOIN (FROM usable WHERE status = 'Success') p ON r.sub_id = p.sub_id AND r.tx_date >= p.tx_date
