-- Each stored pair with its reverse similarity (0.0 when absent).
WITH recs_elements AS (
    SELECT product_id, e.product_id AS similar_id, e.score AS similarity, i
    FROM (SELECT product_id, unnest(recs) AS e, generate_subscripts(recs, 1) AS i FROM product_recs)
    WHERE e IS NOT NULL AND e.product_id IS NOT NULL
),
edges AS (
    SELECT product_id, similar_id, arg_max(similarity, i) AS similarity
    FROM recs_elements GROUP BY product_id, similar_id
)
SELECT a.product_id, a.similar_id, a.similarity AS forward, coalesce(b.similarity, 0.0) AS reverse
FROM edges a LEFT JOIN edges b ON b.product_id = a.similar_id AND b.similar_id = a.product_id
