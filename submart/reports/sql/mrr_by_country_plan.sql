SELECT month_start,
       concat_ws('_', if(grouping(country) = 0, 'country', NULL), if(grouping(plan_type) = 0, 'plan', NULL),
                 if(grouping(country, plan_type) = 3, 'total', NULL)) AS level,
       country, plan_type, count(*) AS subscriptions,
       (coalesce(sum(monthly_12), 0) * (FROM twelfth))::DECIMAL(18, 4) AS mrr
FROM reported_months LEFT JOIN clean_customers USING (customer_id) GROUP BY month_start, CUBE (country, plan_type)
