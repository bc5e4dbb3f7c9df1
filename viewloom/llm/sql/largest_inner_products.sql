-- The exact answer, against which the recall of the search is measured.
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN v]) AND list_bool_or([x != 0 FOR x IN v])
), scores AS (
    SELECT queries.vec_id AS query_id, vectors.vec_id, list_inner_product(queries.v, vectors.v) AS score
    FROM vectors AS queries
    JOIN vectors ON queries.vec_id != vectors.vec_id
    WHERE queries.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
