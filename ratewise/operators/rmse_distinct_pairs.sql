-- RMSE with each rating counted once.
WITH pairs AS (SELECT DISTINCT user_id, product_id FROM product_ratings),
predicted AS (
    SELECT s.user_id, s.product_id, list_sum(list_transform(list_zip(u.features, p.features), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) AS prediction
    FROM pairs s JOIN user_vectors u ON u.user_id = s.user_id JOIN product_vectors p ON p.product_id = s.product_id
)
SELECT sqrt(avg((r.score - p.prediction) ^ 2)) AS rmse
FROM product_ratings r JOIN predicted p USING (user_id, product_id)
