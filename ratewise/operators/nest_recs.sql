-- All predicted pairs of a user as one list, best first.
WITH pairs AS (SELECT DISTINCT user_id, product_id FROM product_ratings),
predicted AS (
    SELECT s.user_id, s.product_id, list_sum(list_transform(list_zip(u.features, p.features), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) AS prediction
    FROM pairs s JOIN user_vectors u ON u.user_id = s.user_id JOIN product_vectors p ON p.product_id = s.product_id
)
SELECT user_id, list({'product_id': product_id, 'score': prediction} ORDER BY prediction DESC, product_id ASC) AS recs
FROM predicted GROUP BY user_id
