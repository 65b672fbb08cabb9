-- The 10 most-rated products of each month.
SELECT year_month, rank, product_id, rating_count FROM (
    SELECT year_month, product_id, rating_count,
           row_number() OVER (PARTITION BY year_month ORDER BY rating_count DESC, product_id ASC)::INTEGER AS rank
    FROM (SELECT CASE WHEN ts <= 253402300799 THEN (year(epoch_ms(ts::BIGINT * 1000)) * 100 + month(epoch_ms(ts::BIGINT * 1000)))::INTEGER END AS year_month, product_id, count(*) AS rating_count
          FROM product_ratings GROUP BY 1, 2))
WHERE rank <= 10
