-- Current score per (user, product): largest ts, then largest score.
SELECT user_id, product_id, max({'ts': ts, 'score': score}).score AS score, max(ts) AS ts, count(*) AS rating_count
FROM product_ratings GROUP BY user_id, product_id
