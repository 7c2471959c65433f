WITH signs AS (
    SELECT vec_id, [coalesce(component > 0, false) FOR component IN embedding] AS bits
    FROM embeddings WHERE len(embedding) > 0
),
distances AS (
    SELECT q.vec_id AS query_id, n.vec_id AS neighbour_id,
           len([pair FOR pair IN list_zip(q.bits, n.bits) IF pair[1] <> pair[2]])::INTEGER AS distance
    FROM signs q, signs n WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INTEGER AS rank,
       neighbour_id, distance
FROM distances QUALIFY rank <= 10
