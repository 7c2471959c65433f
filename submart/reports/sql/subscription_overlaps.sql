SELECT s.sub_id, s.customer_id, e.sub_id AS covering_sub_id,
       (least(s.last_day, e.last_day) - s.start_date + 1)::INTEGER AS overlap_days
FROM service_periods s
JOIN service_periods e ON e.customer_id = s.customer_id AND (e.start_date, e.sub_id) < (s.start_date, s.sub_id)
    AND s.start_date <= e.last_day
QUALIFY row_number() OVER (PARTITION BY s.sub_id ORDER BY e.last_day DESC, e.sub_id) = 1
