-- Per-user rating activity.
SELECT user_id, count(*) AS rating_count, count(DISTINCT product_id) AS product_count, avg(score) AS avg_score,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM product_ratings GROUP BY user_id
