-- The three rankings in one long table.
SELECT 'count' AS statistic, product_id, NULL::INTEGER AS year_month, count(*)::DOUBLE AS value
FROM product_ratings GROUP BY product_id
UNION ALL
SELECT 'monthly_count', product_id, CASE WHEN ts <= 253402300799 THEN (year(epoch_ms(ts::BIGINT * 1000)) * 100 + month(epoch_ms(ts::BIGINT * 1000)))::INTEGER END, count(*)::DOUBLE FROM product_ratings GROUP BY 2, 3
UNION ALL
SELECT 'average', product_id, NULL::INTEGER, avg(score) FROM product_ratings GROUP BY product_id
