WITH billing AS (
    SELECT sub_id, (start_date + to_months(k::INTEGER))::DATE AS period_start,
           (start_date + to_months(k::INTEGER + 1))::DATE - 1 AS period_end, amount
    FROM (SELECT *, unnest(range(datediff('month', start_date, DATE '2026-06-30') + 1)) AS k
          FROM clean_subscriptions WHERE plan_type = 'Monthly')
    WHERE period_start <= coalesce(end_date, 'infinity') AND period_end <= DATE '2026-06-30'
)
SELECT b.*, count(*) FILTER (status = 'Failed') AS failed_attempts
FROM billing b LEFT JOIN transactions_clean t ON t.sub_id = b.sub_id AND tx_date BETWEEN period_start AND period_end
GROUP BY ALL HAVING count(*) FILTER (status = 'Success') = 0
