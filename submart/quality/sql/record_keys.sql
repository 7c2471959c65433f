-- The ids of the customers and subscriptions in the extract and the logged inserts.
SELECT origin, 'customers' AS entity, 'customer_id' AS column_name, customer_id AS value
FROM typed_customers WHERE coalesce(op, 'insert') = 'insert'
UNION ALL SELECT origin, 'subscriptions', 'sub_id', sub_id FROM typed_subscriptions
WHERE coalesce(op, 'insert') = 'insert'
