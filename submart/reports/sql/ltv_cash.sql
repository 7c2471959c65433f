SELECT customer_id, company_name, month_start, cash::DECIMAL(18, 4) AS monthly_spend,
       cash_to_date::DECIMAL(18, 4) AS cumulative_ltv
FROM running_values
