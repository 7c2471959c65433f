FROM (SELECT DISTINCT sub_id, customer_id, plan_type, start_date, end_date, amount
      FROM typed_subscriptions WHERE origin = 'extract' AND sub_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY sub_id) = 1
