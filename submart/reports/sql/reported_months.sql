FROM active_months WHERE month_start <= DATE '2026-06-01'
