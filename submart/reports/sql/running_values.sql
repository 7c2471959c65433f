-- Each customer's months, with their spend and the value reached on both bases.
SELECT *, sum(cash) OVER to_date AS cash_to_date, sum(equivalent_12) OVER to_date AS equivalent_12_to_date
FROM (SELECT customer_id, company_name, country, cohort_month, month_start,
             coalesce(sum(amount), 0) AS cash, coalesce(sum(monthly_12), 0) AS equivalent_12
      FROM customer_calendar LEFT JOIN priced_payments USING (customer_id, month_start) GROUP BY ALL)
WINDOW to_date AS (PARTITION BY customer_id ORDER BY month_start)
