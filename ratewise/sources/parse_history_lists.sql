-- Valid entries of the exported per-user lists, with their 1-based positions.
WITH users AS (
    SELECT (CASE WHEN regexp_full_match(regexp_replace(substr(list_key, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(list_key, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END)::BIGINT AS user_id, entries
    FROM history_lists WHERE starts_with(list_key, 'userId:')
),
elements AS (
    SELECT user_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM users WHERE user_id IS NOT NULL
),
typed AS (
    SELECT user_id, position::INTEGER AS position, len(string_split(entry, ':')) AS n,
           (CASE WHEN regexp_full_match(regexp_replace(string_split(entry, ':')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(entry, ':')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END)::BIGINT AS product_id,
           (CASE WHEN regexp_full_match(regexp_replace(string_split(entry, ':')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(string_split(entry, ':')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(entry, ':')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS score
    FROM elements WHERE entry IS NOT NULL
)
SELECT user_id, position, product_id, score FROM typed
WHERE n >= 2 AND product_id IS NOT NULL AND score IS NOT NULL
