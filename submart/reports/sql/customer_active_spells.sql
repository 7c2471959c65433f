WITH days AS (
    SELECT customer_id, day, day - (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS island
    FROM (SELECT DISTINCT customer_id, unnest(generate_series(start_date, last_day, INTERVAL 1 DAY))::DATE AS day
          FROM service_periods)
),
spells AS (
    SELECT customer_id, min(day) AS spell_start, max(day) AS spell_end FROM days GROUP BY customer_id, island
)
SELECT s.customer_id, (row_number() OVER in_time)::INTEGER AS spell_number, spell_start, spell_end,
       count(*) AS subscriptions, (spell_start - lag(spell_end) OVER in_time - 1)::INTEGER AS gap_days
FROM spells s JOIN service_periods p ON p.customer_id = s.customer_id AND start_date BETWEEN spell_start AND spell_end
GROUP BY s.customer_id, spell_start, spell_end WINDOW in_time AS (PARTITION BY s.customer_id ORDER BY spell_start)
