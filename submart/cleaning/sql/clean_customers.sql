FROM (SELECT DISTINCT customer_id, company_name, country, signup_date
      FROM typed_customers WHERE origin = 'extract' AND customer_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
