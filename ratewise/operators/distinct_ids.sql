-- Distinct users and products of the ratings.
SELECT DISTINCT 'user' AS kind, user_id AS id FROM product_ratings
UNION ALL
SELECT DISTINCT 'product' AS kind, product_id AS id FROM product_ratings
