WITH RECURSIVE keyed AS (
    SELECT customer_id, country,
           string_split(lower(regexp_replace(company_name, '[^\p{L}\p{Nd}]', '', 'g')), '') AS letters
    FROM clean_customers WHERE country <> '' AND len(letters) >= 8
),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b
    FROM keyed a JOIN keyed b ON a.country = b.country AND len(a.letters) - len(b.letters) IN (0, 1)
        AND (a.letters[:3] = b.letters[:3] OR a.letters[-3:] = b.letters[-3:])
    WHERE list_bool_or([a.letters[:i - 1] = b.letters[:i - 1]
                        AND a.letters[i + 1:] = b.letters[i + 1 - (len(a.letters) - len(b.letters)):]
                        FOR i IN range(1, len(a.letters) + 1)])
),
reached AS (
    SELECT customer_id, customer_id AS member FROM clean_customers
    UNION
    SELECT customer_id, b FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON member = a
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
