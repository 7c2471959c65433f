SELECT dataset, month_start, row_count, coalesce(total, 0)::DECIMAL(18, 4) AS total
FROM (SELECT 'ltv' AS dataset, month_start, count(*) AS row_count, sum(cash_to_date)::DECIMAL(18, 4) AS total
      FROM running_values GROUP BY month_start
      UNION ALL SELECT 'mart', NULL, count(*), sum(total_successful_payments)::BIGINT FROM dm_sales_performance
      UNION ALL SELECT 'mrr', NULL, count(*), sum(mrr) FROM mrr_monthly)
