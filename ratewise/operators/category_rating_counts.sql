-- Ratings and distinct rated products per catalog category.
WITH catalog_parts AS (
    SELECT value, string_split(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END, '^') AS p
    FROM catalog_lines
),
catalog_typed AS (
    SELECT value, len(p) AS n, (CASE WHEN regexp_full_match(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END)::BIGINT AS product_id,
           regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS image_url, regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS categories, regexp_replace(p[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tags
    FROM catalog_parts
),
catalog_valid AS (
    SELECT product_id, name, image_url, categories, tags FROM catalog_typed WHERE n >= 7 AND product_id IS NOT NULL
),
categories AS (
    SELECT DISTINCT product_id, regexp_replace(c, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category
    FROM (SELECT product_id, unnest(string_split(categories, '|')) AS c FROM catalog_valid)
)
SELECT category, count(*) AS rating_count, count(DISTINCT r.product_id) AS product_count
FROM categories c JOIN product_ratings r ON r.product_id = c.product_id
WHERE category <> ''
GROUP BY category
