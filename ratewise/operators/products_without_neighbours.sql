-- Catalog products without a stored neighbour other than themselves.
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
recs_elements AS (
    SELECT product_id, e.product_id AS similar_id, e.score AS similarity, i
    FROM (SELECT product_id, unnest(recs) AS e, generate_subscripts(recs, 1) AS i FROM product_recs)
    WHERE e IS NOT NULL AND e.product_id IS NOT NULL
),
edges AS (
    SELECT product_id, similar_id, arg_max(similarity, i) AS similarity
    FROM recs_elements GROUP BY product_id, similar_id
)
SELECT DISTINCT product_id FROM catalog_valid
WHERE product_id NOT IN (SELECT product_id FROM edges WHERE similar_id <> product_id)
