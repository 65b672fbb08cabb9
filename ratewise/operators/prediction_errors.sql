-- Squared error of each rating whose pair has a prediction; join_rows = ratings of the pair.
WITH pairs AS (SELECT DISTINCT user_id, product_id FROM product_ratings),
predicted AS (
    SELECT s.user_id, s.product_id, list_sum(list_transform(list_zip(u.features, p.features), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) AS prediction
    FROM pairs s JOIN user_vectors u ON u.user_id = s.user_id JOIN product_vectors p ON p.product_id = s.product_id
),
rows AS (SELECT user_id, product_id, score, count(*) OVER (PARTITION BY user_id, product_id) AS join_rows FROM product_ratings)
SELECT r.user_id, r.product_id, r.score, p.prediction, (r.score - p.prediction) ^ 2 AS sq_error, r.join_rows
FROM rows r JOIN predicted p USING (user_id, product_id)
