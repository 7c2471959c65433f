SELECT customer_id, company_name, country, signup_date, change_id AS last_change_id
FROM (FROM clean_customers UNION ALL BY NAME FROM typed_customers WHERE origin = 'delivery' AND customer_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND trim(op, ' ') IS DISTINCT FROM 'delete'
