WITH observed AS (
    SELECT if(plan_type = 'Annual', 'Annual', 'Monthly') AS plan,
           coalesce(end_date <= DATE '2026-06-30', false) AS has_ended,
           (if(has_ended, end_date, DATE '2026-06-30') - start_date)::INTEGER AS duration_days
    FROM clean_subscriptions WHERE start_date <= DATE '2026-06-30' AND (end_date IS NULL OR end_date >= start_date)
),
steps AS (
    SELECT plan, duration_days,
           (SELECT count(*) FROM observed o WHERE o.plan = e.plan AND o.duration_days >= e.duration_days) AS at_risk,
           count(*) AS ended
    FROM observed e WHERE has_ended GROUP BY plan, duration_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan ORDER BY duration_days) AS survival FROM steps
