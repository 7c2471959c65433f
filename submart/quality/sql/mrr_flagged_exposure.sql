SELECT month_start, (coalesce(sum(monthly_12), 0) * (FROM twelfth))::DECIMAL(18, 4) AS mrr,
       (coalesce(sum(monthly_12) FILTER (flagged), 0) * (FROM twelfth))::DECIMAL(18, 4) AS flagged_mrr,
       (coalesce(sum(monthly_12) FILTER (NOT flagged), 0) * (FROM twelfth))::DECIMAL(18, 4) AS trusted_mrr,
       count(*) FILTER (flagged) AS flagged_subscriptions
FROM (SELECT *, sub_id IN (SELECT sub_id FROM findings WHERE issue_type LIKE 'subscription%') AS flagged
      FROM reported_months)
GROUP BY month_start
