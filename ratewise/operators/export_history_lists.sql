-- Current histories rendered as key-value lists.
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
all_entries AS (
    SELECT user_id, product_id, score, ts FROM product_ratings WHERE user_id IN (SELECT user_id FROM events)
    UNION ALL
    SELECT user_id, product_id, score, ts FROM events
),
current_history AS (
    SELECT * FROM (
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, product_id DESC, score DESC)::INTEGER AS position,
               product_id, score
        FROM all_entries)
    WHERE position <= 21
)
SELECT 'userId:' || user_id AS list_key,
       list(product_id || ':' || score::VARCHAR ORDER BY position) AS entries
FROM current_history GROUP BY user_id
