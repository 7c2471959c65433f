SELECT month_start, (sum(monthly_12) * (FROM twelfth))::DECIMAL(18, 4) AS mrr FROM active_months GROUP BY ALL
