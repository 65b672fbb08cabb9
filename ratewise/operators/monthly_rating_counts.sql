-- Ratings per (month, product).
SELECT product_id, count(*) AS rating_count, year_month
FROM (SELECT product_id, CASE WHEN ts <= 253402300799 THEN (year(epoch_ms(ts::BIGINT * 1000)) * 100 + month(epoch_ms(ts::BIGINT * 1000)))::INTEGER END AS year_month FROM product_ratings)
GROUP BY year_month, product_id
ORDER BY year_month DESC NULLS LAST, rating_count DESC, product_id ASC
