SELECT customer_id, company_name, country, sum(cash) AS ltv FROM running_values GROUP BY ALL
