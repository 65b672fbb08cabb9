-- One row per directed pair of the stored lists; a repeated neighbour keeps its last score.
WITH recs_elements AS (
    SELECT product_id, e.product_id AS similar_id, e.score AS similarity, i
    FROM (SELECT product_id, unnest(recs) AS e, generate_subscripts(recs, 1) AS i FROM product_recs)
    WHERE e IS NOT NULL AND e.product_id IS NOT NULL
),
edges AS (
    SELECT product_id, similar_id, arg_max(similarity, i) AS similarity
    FROM recs_elements GROUP BY product_id, similar_id
)
SELECT product_id, similar_id, similarity FROM edges
