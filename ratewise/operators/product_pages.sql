WITH lines AS (SELECT str_split(ltrim(value, chr(65279)), '^') AS f FROM catalog_lines),
fields AS (
    SELECT list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f FROM lines WHERE len(f) >= 7
),
products AS (
    SELECT try_cast(f[1] AS INTEGER)::BIGINT AS product_id, f[2] AS name, f[5] AS image_url, f[6] AS categories, f[7] AS tags FROM fields
    WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS INTEGER) IS NOT NULL
),
texts AS (
    SELECT * FROM products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY name DESC, image_url DESC, categories DESC, tags DESC) = 1
),
rated AS (SELECT product_id, count(*) AS rating_count, avg(score) AS avg_score FROM product_ratings GROUP BY product_id),
entries AS (SELECT product_id, unnest(recs) AS r, generate_subscripts(recs, 1) AS place FROM product_recs),
neighbours AS (
    SELECT e.product_id, t.product_id AS similar_id, t.name, t.image_url, e.r.score AS score
    FROM (SELECT * FROM entries WHERE r.product_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY product_id, r.product_id ORDER BY place DESC) = 1) e
    JOIN texts t ON t.product_id = e.r.product_id WHERE e.product_id <> t.product_id AND e.r.score IS NOT NULL
),
best AS (SELECT * FROM neighbours QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY score DESC, similar_id) <= 20),
nested AS (
    SELECT product_id, list({'product_id': similar_id, 'name': name, 'image_url': image_url, 'score': score} ORDER BY score DESC, similar_id) AS "similar"
    FROM best GROUP BY product_id
)
SELECT t.*, coalesce(rating_count, 0) AS rating_count, avg_score, coalesce(n."similar", []) AS "similar"
FROM texts t LEFT JOIN rated r ON r.product_id = t.product_id LEFT JOIN nested n ON n.product_id = t.product_id
