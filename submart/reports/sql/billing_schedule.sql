SELECT date_trunc('month', due_date)::DATE AS month_start, if(plan_type = 'Annual', 'Annual', 'Monthly') AS plan,
       count(*) AS invoices, coalesce(sum(amount), 0)::DECIMAL(18, 4) AS amount_due
FROM due_dates WHERE due_date > DATE '2026-06-30' GROUP BY ALL
