SELECT 'no_duplicates_tx_clean' AS check_name, n = 0 AS holds,
       n || ' duplicate (sub_id,tx_date,status) groups' AS details
FROM (SELECT count(*) - count(DISTINCT (sub_id, tx_date, status)) AS n FROM transactions_clean)
UNION ALL
SELECT 'dq_issues_all_four_types', count(*) = 4, coalesce(string_agg(issue_type, ',' ORDER BY issue_type), 'none')
FROM (SELECT DISTINCT issue_type FROM findings)
UNION ALL
SELECT 'dm_one_row_per_sub_id', count(*) = count(DISTINCT sub_id),
       format('rows={} distinct_sub_id={}', count(*), count(DISTINCT sub_id))
FROM dm_sales_performance
UNION ALL
SELECT 'mrr_s1_annual_100_per_month', count(*) > 0, format('months with mrr=100: {}', count(*)) FROM mrr_monthly
WHERE mrr = 100
UNION ALL
SELECT 's1_total_success_excludes_failed_refunded', coalesce(n = 1, false), 's1 total_successful_payments=' || n
FROM (SELECT arg_min(total_successful_payments, sub_id) AS n
      FROM dm_sales_performance JOIN clean_subscriptions USING (sub_id)
      WHERE plan_type = 'Annual')
UNION ALL
SELECT 'cumulative_ltv_non_decreasing', count(*) = 0, if(count(*) = 0, 'OK', 'decrease found')
FROM running_values WHERE equivalent_12 < 0 AND month_start > cohort_month
