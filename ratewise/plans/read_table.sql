-- The rating store exactly as stored.
SELECT user_id, product_id, score, ts FROM product_ratings
