SELECT country, (row_number() OVER (PARTITION BY country ORDER BY ltv DESC, customer_id))::INTEGER AS place,
       customer_id, company_name, ltv::DECIMAL(18, 4) AS ltv,
       ltv / sum(ltv) OVER (PARTITION BY country) AS country_share
FROM customer_values WHERE ltv > 0 QUALIFY place <= 10
