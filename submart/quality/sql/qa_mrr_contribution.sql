SELECT sub_id, count(month_start)::INTEGER AS months,
       (s.amount * (FROM twelfth))::DECIMAL(18, 4) AS monthly_contribution,
       (s.amount * count(month_start) * (FROM twelfth))::DECIMAL(18, 4) AS recognised,
       (s.amount * (count(month_start) - 12) * (FROM twelfth))::DECIMAL(18, 4) AS excess,
       CASE WHEN s.end_date IS NULL THEN 'OPEN' WHEN months = 12 THEN 'PASS' ELSE 'FAIL' END AS status
FROM clean_subscriptions s LEFT JOIN active_months USING (sub_id)
WHERE s.plan_type = 'Annual' AND s.amount IS NOT NULL GROUP BY sub_id, s.amount, s.end_date
