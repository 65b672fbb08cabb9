WITH lines AS (
    SELECT str_split(ltrim(value, chr(65279)), '^') AS f FROM catalog_lines
),
valid AS (
    SELECT try_cast(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER)::BIGINT AS product_id, f[7] AS tags FROM lines
    WHERE len(f) >= 7 AND regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
),
tags AS (
    SELECT DISTINCT product_id, tag FROM (
        SELECT product_id, regexp_replace(unnest(str_split(tags, '|')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tag FROM valid WHERE product_id IS NOT NULL
    ) WHERE tag <> ''
),
weights AS (
    SELECT product_id, tag, ln((SELECT count(DISTINCT product_id) FROM tags) / count(*) OVER (PARTITION BY tag)) AS w FROM tags
),
norms AS (SELECT product_id, sqrt(sum(w * w)) AS norm FROM weights GROUP BY product_id),
neighboured AS (
    SELECT DISTINCT product_id FROM (SELECT product_id, unnest(recs) AS r FROM product_recs) WHERE r.product_id <> product_id
),
pairs AS (
    SELECT x.product_id, y.product_id AS similar_id, round(sum(x.w * x.w) / (any_value(nx.norm) * any_value(ny.norm)), 9) AS similarity
    FROM weights x JOIN weights y ON x.tag = y.tag AND x.product_id <> y.product_id
    JOIN norms nx ON nx.product_id = x.product_id JOIN norms ny ON ny.product_id = y.product_id
    WHERE x.product_id NOT IN (SELECT product_id FROM neighboured) AND nx.norm > 0 AND ny.norm > 0
    GROUP BY x.product_id, y.product_id
),
ranked AS (
    SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_id) AS rank, similar_id, similarity
    FROM pairs WHERE similarity > 0
)
SELECT * FROM ranked WHERE rank <= 20
