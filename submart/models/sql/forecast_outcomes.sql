-- The countries and months that the forecast is tested on, with their revenue and that of the month before them all.
WITH totals AS (
    SELECT country, month_start, (coalesce(sum(monthly_12), 0) * (FROM twelfth))::DECIMAL(18, 4) AS mrr
    FROM active_months LEFT JOIN clean_customers USING (customer_id) GROUP BY country, month_start
),
tested AS (
    SELECT country, make_date(2026, unnest(range(1, 7)), 1) AS month_start,
           coalesce(max(mrr) FILTER (totals.month_start = DATE '2025-12-01'), 0) AS last_known_mrr
    FROM totals WHERE totals.month_start < DATE '2026-01-01' GROUP BY country
)
SELECT t.*, coalesce(mrr, 0) AS actual_mrr
FROM tested t LEFT JOIN totals a ON a.country IS NOT DISTINCT FROM t.country AND a.month_start = t.month_start
