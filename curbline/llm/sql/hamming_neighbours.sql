WITH codes AS (
    SELECT vec_id, array_to_string(list_transform(embedding, lambda x: CASE WHEN x > 0 AND NOT isnan(x) THEN 1 ELSE 0 END), '')::BIT AS code
    FROM embeddings WHERE len(embedding) > 0),
pairs AS (
    SELECT query.vec_id AS query_id, found.vec_id, bit_count(xor(query.code, found.code))::INTEGER AS distance
    FROM codes query, codes found WHERE query.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INTEGER AS rank, vec_id, distance
FROM pairs QUALIFY rank <= 10
