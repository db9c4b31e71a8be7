-- The groups that comparing all vectors of a label in double precision gives.
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, len(embedding) AS dimensions, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
      AND len([part FOR part IN embedding IF part <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable AS one JOIN usable AS other USING (label, dimensions)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.93
),
degrees AS (SELECT vec_id, count(b) AS n_links FROM embeddings LEFT JOIN links ON a = vec_id GROUP BY ALL),
reached (vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT b, origin FROM reached JOIN links ON a = vec_id
)
SELECT vec_id, n_links, min(origin) AS component_id, vec_id = min(origin) AS kept
FROM degrees JOIN reached USING (vec_id)
GROUP BY vec_id, n_links
