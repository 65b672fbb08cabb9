WITH lines AS (SELECT str_split(ltrim(value, chr(65279)), '^') AS f FROM catalog_lines),
ids AS (
    SELECT DISTINCT try_cast(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER)::BIGINT AS id FROM lines
    WHERE len(f) >= 7 AND regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
),
entries AS (SELECT product_id, unnest(recs) AS r, generate_subscripts(recs, 1) AS place FROM product_recs),
pairs AS (
    SELECT product_id AS a, r.product_id AS b, arg_max(coalesce(r.score, -1), place) AS score FROM entries
    WHERE r.product_id IS NOT NULL GROUP BY ALL
),
sound AS (
    SELECT * FROM pairs WHERE a <> b AND score > 0.6 AND NOT isnan(score) AND a IN (SELECT id FROM ids) AND b IN (SELECT id FROM ids)
),
both_ways AS (
    SELECT a, b, max(score) AS score FROM (SELECT a, b, score FROM sound UNION ALL SELECT b, a, score FROM sound) GROUP BY a, b
)
SELECT a AS product_id, list({'product_id': b, 'score': score} ORDER BY score DESC, b) AS recs FROM both_ways GROUP BY a
