WITH payments AS (
    SELECT month_start, amount, least(datediff('month', tx_date, refund_date), 12) AS earned
    FROM priced_payments p
    LEFT JOIN refund_matching r ON r.sub_id = p.sub_id AND payment_date = tx_date AND outcome = 'matched'
    WHERE plan_type = 'Annual'
),
parts AS (
    SELECT (month_start + to_months(age::INTEGER))::DATE AS month_start, age::INTEGER AS age, amount, earned
    FROM (SELECT *, unnest(range(least(earned + 1, 12))) AS age FROM payments)
),
months AS (
    SELECT month_start, sum(amount * (12 - age)) FILTER (age > 0) AS opening_balance,
           sum(amount * 12) FILTER (age = 0) AS billed, sum(amount) FILTER (age < earned) AS recognised,
           sum(amount * (12 - age)) FILTER (age = earned) AS released_by_refunds,
           sum(amount * (11 - age)) FILTER (age < earned) AS closing_balance
    FROM (SELECT unnest(generate_series(min(month_start), DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month_start
          FROM parts)
    LEFT JOIN parts USING (month_start) GROUP BY month_start
)
SELECT month_start, (coalesce(COLUMNS(* EXCLUDE month_start), 0) * (FROM twelfth))::DECIMAL(18, 4) FROM months
