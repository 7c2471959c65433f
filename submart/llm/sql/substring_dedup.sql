-- Bytes are handled as pairs of hexadecimal digits.
WITH spelt AS (SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(digits) // 2 AS n_bytes FROM documents),
chunks AS (
    SELECT doc_id, first_place, digits[2 * first_place + 1:2 * first_place + 1200] AS chunk
    FROM spelt, unnest(range(0, n_bytes, 500)) AS firsts(first_place)
),
strings AS (
    SELECT doc_id, first_place + step AS place, chunk[2 * step + 1:2 * step + 200] AS string
    FROM chunks, unnest(range(least(500, strlen(chunk) // 2))) AS steps(step)
),
judged AS (
    SELECT doc_id, place, string[:2] AS byte,
           strlen(string) = 200 AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS repeated
    FROM strings
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed FROM judged
),
edges AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM spelt LEFT JOIN edges USING (doc_id) GROUP BY doc_id, n_bytes
