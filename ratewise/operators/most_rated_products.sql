-- The 20 most-rated products.
SELECT row_number() OVER (ORDER BY rating_count DESC, product_id ASC)::INTEGER AS rank, product_id, rating_count
FROM (SELECT product_id, count(*) AS rating_count FROM product_ratings GROUP BY product_id)
ORDER BY rank LIMIT 20
