SELECT cluster_id, count(*) AS accounts, count(*) FILTER (value > 0) AS paying_accounts,
       sum(value)::DECIMAL(18, 4) AS ltv, max(value)::DECIMAL(18, 4) AS largest_account_ltv
FROM (SELECT cluster_id, coalesce(ltv, 0) AS value
      FROM duplicate_customer_clusters LEFT JOIN customer_values USING (customer_id))
GROUP BY cluster_id HAVING accounts > 1
