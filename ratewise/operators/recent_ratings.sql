-- Each user's 21 newest stored ratings.
SELECT * FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, product_id DESC, score DESC)::INTEGER AS position,
           product_id, score
    FROM product_ratings)
WHERE position <= 21
