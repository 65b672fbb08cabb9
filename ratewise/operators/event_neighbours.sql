-- Each distinct rating event with every stored neighbour of its product.
WITH marked AS (
    SELECT seq, arrived_at, regexp_replace(split_part(value, 'PRODUCT_RATING_PREFIX:', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS payload
    FROM rating_log WHERE contains(value, 'PRODUCT_RATING_PREFIX:')
),
payload_typed AS (
    SELECT seq, arrived_at, payload AS _line, len(string_split(payload, '|')) AS n,
           (CASE WHEN regexp_full_match(regexp_replace(string_split(payload, '|')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(payload, '|')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END)::BIGINT AS user_id,
           (CASE WHEN regexp_full_match(regexp_replace(string_split(payload, '|')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(payload, '|')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END)::BIGINT AS product_id,
           (CASE WHEN regexp_full_match(regexp_replace(string_split(payload, '|')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(string_split(payload, '|')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(payload, '|')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS score,
           (CASE WHEN regexp_full_match(regexp_replace(string_split(payload, '|')[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(payload, '|')[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END)::BIGINT AS ts
    FROM marked
),
payload_valid AS (
    SELECT seq, arrived_at, user_id, product_id, score, ts FROM payload_typed
    WHERE _line <> '' AND n >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL
      AND score IS NOT NULL AND ts IS NOT NULL
),
events AS (
    SELECT DISTINCT user_id, product_id, score, ts FROM payload_valid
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
SELECT e.user_id, e.product_id, e.score, e.ts, x.similar_id, x.similarity
FROM events e JOIN edges x ON x.product_id = e.product_id
