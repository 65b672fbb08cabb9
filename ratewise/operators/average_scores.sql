-- Mean score per product, highest first.
SELECT product_id, avg(score) AS avg_score FROM product_ratings GROUP BY product_id
ORDER BY avg_score DESC, product_id ASC
