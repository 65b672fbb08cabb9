-- The rating store without exact repeats.
SELECT DISTINCT user_id, product_id, score, ts FROM product_ratings
