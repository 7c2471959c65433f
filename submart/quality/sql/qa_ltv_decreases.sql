SELECT customer_id, month_start, (before * (FROM twelfth))::DECIMAL(18, 4) AS previous_ltv,
       (equivalent_12_to_date * (FROM twelfth))::DECIMAL(18, 4) AS cumulative_ltv
FROM (SELECT *, lag(equivalent_12_to_date) OVER (PARTITION BY customer_id ORDER BY month_start) AS before
      FROM running_values)
WHERE equivalent_12_to_date < before
