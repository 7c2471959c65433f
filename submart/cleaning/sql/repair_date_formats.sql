SELECT delivery_id, raw_tx_date AS raw_date, if(day IS NULL, 'unreadable', form) AS spelling, day AS repaired_date
FROM (
    SELECT *, trim(raw_tx_date, ' ') AS text,
           CASE WHEN regexp_full_match(text, '\d{8}') THEN 'compact'
                WHEN regexp_full_match(text, '\d{4}/\d\d/\d\d') THEN 'year_first'
                WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN 'month_first'
                WHEN regexp_full_match(text, '[A-Za-z]{3} \d{1,2} \d{4}') THEN 'month_name'
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'with_time'
           END AS form,
           CASE form WHEN 'compact' THEN try_strptime(text, '%Y%m%d')
                     WHEN 'year_first' THEN try_strptime(text, '%Y/%m/%d')
                     WHEN 'month_first' THEN try_strptime(text, '%m/%d/%Y')
                     WHEN 'month_name' THEN try_strptime(text, '%b %d %Y')
                     WHEN 'with_time' THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
           END::DATE AS any_day,
           if(year(any_day) > 0, any_day, NULL) AS day
    FROM typed_feed WHERE unreadable
)
