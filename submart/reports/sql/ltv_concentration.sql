SELECT customer_id, ltv::DECIMAL(18, 4) AS ltv, row_number() OVER ranked AS place,
       sum(ltv) OVER ranked / sum(ltv) OVER () AS cumulative_share,
       (1 + 10 * (place - 1) // count(*) OVER ())::INTEGER AS decile
FROM customer_values WHERE ltv > 0 WINDOW ranked AS (ORDER BY ltv DESC, customer_id)
