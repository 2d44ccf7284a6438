WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM vectors AS one
    JOIN vectors AS other ON other.label = one.label AND len(other.vector) = len(one.vector)
    WHERE other.vec_id <> one.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
),
reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reachable.vec_id, links.partner FROM reachable JOIN links ON links.vec_id = reachable.reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable
GROUP BY vec_id
