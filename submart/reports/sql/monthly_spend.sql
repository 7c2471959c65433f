SELECT customer_id, month_start, count(*) AS payments, sum(amount)::DECIMAL(18, 4) AS cash_spend,
       (sum(monthly_12) * (FROM twelfth))::DECIMAL(18, 4) AS equivalent_spend
FROM priced_payments SEMI JOIN clean_customers USING (customer_id) GROUP BY ALL
