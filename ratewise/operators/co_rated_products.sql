WITH likes AS (SELECT DISTINCT user_id, product_id FROM product_ratings WHERE score > 3 AND NOT isnan(score)),
sizes AS (SELECT product_id, count(*) AS n FROM likes GROUP BY product_id),
common AS (
    SELECT x.product_id, y.product_id AS similar_id, count(*) AS common_users
    FROM likes x JOIN likes y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY ALL
),
ranked AS (
    SELECT c.product_id, row_number() OVER (PARTITION BY c.product_id ORDER BY c.common_users * c.common_users / s.n DESC, c.similar_id) AS rank,
        c.similar_id, c.common_users, c.common_users / sqrt(p.n::DOUBLE * s.n) AS similarity
    FROM common c JOIN sizes p ON p.product_id = c.product_id JOIN sizes s ON s.product_id = c.similar_id
)
SELECT product_id, rank, similar_id, common_users, similarity FROM ranked WHERE rank <= 20
