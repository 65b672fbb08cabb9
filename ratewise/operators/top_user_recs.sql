-- The 20 best positive scores per user over all rated products.
WITH users AS (SELECT * FROM user_vectors WHERE user_id IN (SELECT user_id FROM product_ratings)),
items AS (SELECT * FROM product_vectors WHERE product_id IN (SELECT product_id FROM product_ratings)),
scored AS (
    SELECT u.user_id, p.product_id, list_sum(list_transform(list_zip(u.features, p.features), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) AS score FROM users u CROSS JOIN items p
)
SELECT * FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id ASC)::INTEGER AS rank,
           product_id, score
    FROM scored WHERE score > 0)
WHERE rank <= 20
