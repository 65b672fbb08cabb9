-- Candidate and history-entry pairs with similarity of at least 0.4.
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
),
store_pairs AS (SELECT DISTINCT user_id, product_id FROM product_ratings),
first_event AS (
    SELECT user_id, product_id, min((ts, product_id, score)) AS first_key FROM events GROUP BY user_id, product_id
),
neighbours AS (
    SELECT e.user_id, e.product_id, e.score, e.ts, x.similar_id, x.similarity
    FROM events e JOIN edges x ON x.product_id = e.product_id
),
unrated AS (
    SELECT n.* FROM neighbours n
    LEFT JOIN first_event f ON f.user_id = n.user_id AND f.product_id = n.similar_id
    WHERE NOT EXISTS (SELECT 1 FROM store_pairs s WHERE s.user_id = n.user_id AND s.product_id = n.similar_id)
      AND (f.first_key IS NULL OR f.first_key > (n.ts, n.product_id, n.score))
),
candidates AS (
    SELECT * FROM (
        SELECT user_id, product_id, score, ts,
               row_number() OVER (PARTITION BY user_id, product_id, score, ts
                                  ORDER BY similarity DESC, similar_id ASC)::INTEGER AS rank,
               similar_id AS candidate_id, similarity
        FROM unrated)
    WHERE rank <= 20
),
entries AS (
    SELECT e.user_id, e.product_id, e.score, e.ts, s.ts AS h_ts, s.product_id AS h_product, s.score AS h_score
    FROM events e JOIN product_ratings s ON s.user_id = e.user_id
    UNION ALL
    SELECT e.user_id, e.product_id, e.score, e.ts, o.ts, o.product_id, o.score
    FROM events e JOIN events o ON o.user_id = e.user_id AND (o.ts, o.product_id, o.score) <= (e.ts, e.product_id, e.score)
),
history AS (
    SELECT * FROM (
        SELECT user_id, product_id, score, ts, h_product, h_score,
               row_number() OVER (PARTITION BY user_id, product_id, score, ts
                                  ORDER BY h_ts DESC, h_product DESC, h_score DESC)::INTEGER AS position
        FROM entries)
    WHERE position <= 21
),
evidence AS (
    SELECT c.user_id, c.product_id, c.score, c.ts, c.candidate_id, h.position,
           h.h_product AS history_product_id, h.h_score AS history_score,
           coalesce(x.similarity, 0.0) AS similarity, coalesce(x.similarity, 0.0) * h.h_score AS evidence
    FROM candidates c
    JOIN history h ON h.user_id = c.user_id AND h.product_id = c.product_id AND h.score = c.score AND h.ts = c.ts
    LEFT JOIN edges x ON x.product_id = c.candidate_id AND x.similar_id = h.h_product
    WHERE coalesce(x.similarity, 0.0) >= 0.4
),
scores AS (
    SELECT user_id, product_id, score, ts, candidate_id, count(*) AS n,
           count(*) FILTER (WHERE history_score > 3) AS hi,
           count(*) - count(*) FILTER (WHERE history_score > 3) AS lo,
           sum(evidence) / count(*) + log10(greatest(count(*) FILTER (WHERE history_score > 3), 1))
             - log10(greatest(count(*) - count(*) FILTER (WHERE history_score > 3), 1)) AS value
    FROM evidence GROUP BY user_id, product_id, score, ts, candidate_id
)
SELECT * FROM evidence
