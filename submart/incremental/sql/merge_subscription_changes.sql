SELECT sub_id, customer_id, plan_type, start_date, end_date, amount, change_id AS last_change_id
FROM (FROM clean_subscriptions
      UNION ALL BY NAME FROM typed_subscriptions WHERE origin = 'delivery' AND sub_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY sub_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND trim(op, ' ') IS DISTINCT FROM 'delete'
