-- Neighbour lists built from the similar pairs, best first.
WITH norms AS (
    SELECT product_id, features, sqrt(list_sum(list_transform(features, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
    FROM product_vectors
),
sims AS (
    SELECT a.product_id, b.product_id AS similar_id,
           list_sum(list_transform(list_zip(a.features, b.features), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) / (a.norm * b.norm) AS similarity
    FROM norms a JOIN norms b ON a.product_id <> b.product_id
    WHERE a.norm > 0 AND b.norm > 0
),
above AS (SELECT * FROM sims WHERE similarity > 0.6)
SELECT product_id, list({'product_id': similar_id, 'score': similarity} ORDER BY similarity DESC, similar_id ASC) AS recs
FROM above GROUP BY product_id
