-- Invalid rating lines with the first rule they break.
WITH lines_typed AS (
    SELECT value AS _line, len(string_split(value, ',')) AS n,
           (CASE WHEN regexp_full_match(regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END)::BIGINT AS user_id,
           (CASE WHEN regexp_full_match(regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END)::BIGINT AS product_id,
           (CASE WHEN regexp_full_match(regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS score,
           (CASE WHEN regexp_full_match(regexp_replace(string_split(value, ',')[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(value, ',')[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END)::BIGINT AS ts
    FROM rating_lines
),
reasons AS (
    SELECT _line AS value, CASE
        WHEN regexp_replace(_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'empty' WHEN n < 4 THEN 'fields' WHEN user_id IS NULL THEN 'user'
        WHEN product_id IS NULL THEN 'product' WHEN score IS NULL THEN 'score' WHEN ts IS NULL THEN 'ts' END AS reason
    FROM lines_typed
)
SELECT value, reason FROM reasons WHERE reason IS NOT NULL
