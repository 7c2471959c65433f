SELECT month_start, count(*) AS subscriptions,
       (coalesce(sum(amount * if(plan_type = 'Annual', 1, 12)), 0) * (FROM twelfth))::DECIMAL(18, 4) AS mrr
FROM (SELECT *, unnest(generate_series(date_trunc('month', start_date), least(end_date, DATE '2026-09-30'),
                                       INTERVAL 1 MONTH))::DATE
                    AS month_start
      FROM merge_subscription_changes)
GROUP BY month_start
