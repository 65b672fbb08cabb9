-- Each user's top-20 positive scores as one list.
WITH users AS (SELECT * FROM user_vectors WHERE user_id IN (SELECT user_id FROM product_ratings)),
items AS (SELECT * FROM product_vectors WHERE product_id IN (SELECT product_id FROM product_ratings)),
scored AS (
    SELECT u.user_id, p.product_id, list_sum(list_transform(list_zip(u.features, p.features), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) AS score FROM users u CROSS JOIN items p
)
SELECT user_id, list({'product_id': product_id, 'score': score} ORDER BY score DESC, product_id ASC) AS recs FROM (
    SELECT user_id, product_id, score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id ASC) AS rank
    FROM scored WHERE score > 0)
WHERE rank <= 20 GROUP BY user_id
