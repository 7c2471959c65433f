-- Each subscription's due dates, through its end and at most a year past the extract.
SELECT sub_id, plan_type, amount, (start_date + to_months(k::INTEGER))::DATE AS due_date
FROM (SELECT *, if(plan_type = 'Annual', 12, 1) AS cycle,
             unnest(range(0, datediff('month', start_date, DATE '2027-06-30') + 1, cycle)) AS k
      FROM clean_subscriptions)
WHERE due_date <= least(end_date, DATE '2027-06-30')
