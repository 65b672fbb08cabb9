-- Ratings per (product, score).
SELECT product_id, score, count(*) AS rating_count FROM product_ratings GROUP BY product_id, score
