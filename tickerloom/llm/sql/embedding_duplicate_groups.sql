-- Every vector with its partners at a cosine of 0.9 or more, and the smallest id that it reaches over them.
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS embedding
    FROM embeddings
    WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding))
      AND (list_min(embedding) < 0 OR list_max(embedding) > 0)
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM vectors AS one JOIN vectors AS other ON one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.embedding) = len(other.embedding)
               THEN list_cosine_similarity(one.embedding, other.embedding) >= 0.9 END
), reached(vec_id, partner) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.partner FROM reached JOIN links ON links.vec_id = reached.partner
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(partner) AS component_id,
       vec_id = min(partner) AS kept
FROM reached
GROUP BY vec_id
