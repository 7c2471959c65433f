SELECT customer_id, company_name, month_start, (equivalent_12 * (FROM twelfth))::DECIMAL(18, 4) AS monthly_spend,
       (equivalent_12_to_date * (FROM twelfth))::DECIMAL(18, 4) AS cumulative_ltv
FROM running_values
