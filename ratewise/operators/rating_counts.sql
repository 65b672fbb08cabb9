-- Ratings per product, least rated first.
SELECT product_id, count(*) AS rating_count FROM product_ratings GROUP BY product_id
ORDER BY rating_count ASC, product_id ASC
