-- Counts and control totals of the objects in which the two loads agree. Each total is cast by itself,
-- because a union of unlike decimals would drop digits.
SELECT 'customers' AS object, count(*) AS row_count, sum(length(company_name))::DECIMAL(18, 4) AS total
FROM clean_customers
UNION ALL SELECT 'subscriptions', count(*), sum(amount)::DECIMAL(18, 4) FROM clean_subscriptions
UNION ALL SELECT 'dq_issues', count(*), sum(length(details))::BIGINT FROM findings
UNION ALL SELECT 'dm_sales_performance', count(*), sum(total_successful_payments)::BIGINT FROM dm_sales_performance
UNION ALL SELECT 'mrr', count(*), sum(mrr)::DECIMAL(18, 4) FROM mrr_monthly
