-- Ratings, active users and the share of scores from 4 up, per UTC calendar month.
WITH dated AS (
  SELECT user_id, product_id, score, ts, CASE WHEN ts <= 253402300799 THEN (year(epoch_ms(ts::BIGINT * 1000)) * 100 + month(epoch_ms(ts::BIGINT * 1000)))::INTEGER END AS year_month FROM product_ratings
)
SELECT year_month, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(CASE WHEN score >= 4 THEN 1.0 ELSE 0.0 END) AS liked_share
FROM dated GROUP BY year_month
