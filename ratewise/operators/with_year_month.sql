-- Ratings with their UTC calendar month as yyyyMM.
SELECT user_id, product_id, score, ts, CASE WHEN ts <= 253402300799 THEN (year(epoch_ms(ts::BIGINT * 1000)) * 100 + month(epoch_ms(ts::BIGINT * 1000)))::INTEGER END AS year_month FROM product_ratings
