SELECT sub_id, month_start, (row_number() OVER (PARTITION BY sub_id ORDER BY month_start))::INTEGER AS month_number,
       customer_id, plan_type, amount, (monthly_12 * (FROM twelfth))::DECIMAL(18, 4) AS contribution
FROM active_months
