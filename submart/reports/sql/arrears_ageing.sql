WITH running AS (
    SELECT sub_id, customer_id, max(paid) AS last_paid, count(paid) AS payments
    FROM (SELECT *, if(status = 'Success' AND tx_date BETWEEN start_date AND DATE '2026-06-30', tx_date, NULL) AS paid
          FROM clean_subscriptions LEFT JOIN transactions_clean USING (sub_id))
    WHERE DATE '2026-06-30' BETWEEN start_date AND coalesce(end_date, 'infinity') GROUP BY ALL
),
unsettled AS (
    FROM running JOIN due_dates USING (sub_id) WHERE due_date <= DATE '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY sub_id ORDER BY due_date) > payments
)
SELECT sub_id, customer_id, last_paid, (DATE '2026-06-30' - min(due_date))::INTEGER AS days_overdue,
       CASE WHEN days_overdue > 90 THEN 'over 90' WHEN days_overdue > 60 THEN '61-90'
            WHEN days_overdue > 30 THEN '31-60' ELSE '0-30' END AS age_band,
       count(*) AS open_invoices, coalesce(sum(amount), 0)::DECIMAL(18, 4) AS amount_owed
FROM unsettled GROUP BY sub_id, customer_id, last_paid
