-- Every embedding with its number of others at a cosine of 0.9 or more, and the smallest id that such links reach.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, list_resize(b.vector, len(a.vector), 0)) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT links.vec_id, reached_id FROM links JOIN reached ON links.other = reached.vec_id
    WHERE reached_id < links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(reached_id) AS component_id, vec_id = component_id AS kept
FROM reached
GROUP BY vec_id
