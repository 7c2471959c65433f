WITH headers(entity, header) AS (
    VALUES ('customers', 'customer_id,company_name,country,signup_date'),
           ('subscriptions', 'sub_id,customer_id,plan_type,start_date,end_date,amount'),
           ('transactions', 'tx_id,sub_id,tx_date,status')
),
judged AS (
    SELECT line_id, entity,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, ''))
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields,
           CASE WHEN header IS NULL THEN 'unknown_entity'
                WHEN line = '' THEN 'empty'
                WHEN line = header THEN 'header'
                WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN 'malformed'
                WHEN len(fields) <> len(string_split(header, ',')) THEN 'field_count'
                ELSE 'accepted'
           END AS outcome
    FROM raw_export_lines LEFT JOIN headers USING (entity)
)
SELECT line_id, entity, outcome,
       kept[1] AS field_1, kept[2] AS field_2, kept[3] AS field_3, kept[4] AS field_4, kept[5] AS field_5,
       kept[6] AS field_6
FROM (SELECT *, if(outcome = 'accepted', fields, NULL) AS kept FROM judged)
