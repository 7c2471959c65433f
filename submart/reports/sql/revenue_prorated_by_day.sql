WITH served AS (
    SELECT month_start, coalesce(monthly_12 * 100, 0)::HUGEINT AS cents_12, day(last_day(month_start)) AS month_days,
           least(coalesce(end_date, DATE '2026-06-30'), last_day(month_start)) AS last_served,
           greatest(last_served - greatest(start_date, month_start) + 1, 0) AS days
    FROM reported_months
),
months AS (
    SELECT month_start, 12 * month_days AS divisor, sum(cents_12) AS full_12, sum(days) AS days_served,
           100 * sum(cents_12 * days) AS earned, 100 * sum(cents_12 * (month_days - days)) AS idle
    FROM served GROUP BY month_start, month_days
)
-- Whole numbers, because here a result can lie exactly between two reported values.
SELECT month_start, (full_12::BIGINT * 0.01 * (FROM twelfth))::DECIMAL(18, 4) AS mrr,
       days_served::BIGINT AS service_days,
       ((sign(earned) * ((2 * abs(earned) + divisor) // (2 * divisor)))::BIGINT * 0.0001)::DECIMAL(18, 4)
           AS prorated_revenue,
       ((sign(idle) * ((2 * abs(idle) + divisor) // (2 * divisor)))::BIGINT * 0.0001)::DECIMAL(18, 4) AS overstatement
FROM months
