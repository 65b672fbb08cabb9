-- Per day with an event that arrived in time: the 20 products with the greatest rise over the week before.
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
first_arrival AS (
    SELECT user_id, product_id, score, ts, min(arrived_at) AS arrived_at FROM payload_valid GROUP BY ALL
),
counted AS (
    SELECT product_id, ts // 86400 AS day FROM first_arrival WHERE epoch_us(arrived_at) - ts * 1000000 <= 259200000000
),
ratings AS (
    SELECT * FROM counted UNION ALL SELECT product_id, floor(ts / 86400)::BIGINT FROM product_ratings
),
weeks AS (
    SELECT d.day, r.product_id, count(*) FILTER (WHERE r.day > d.day - 7) AS recent_count, count(*) FILTER (WHERE r.day <= d.day - 7) AS previous_count
    FROM (SELECT DISTINCT day FROM counted) d JOIN ratings r ON r.day BETWEEN d.day - 13 AND d.day
    GROUP BY ALL
)
SELECT DATE '1970-01-01' + day::INTEGER AS day,
       row_number() OVER (PARTITION BY day ORDER BY recent_count - previous_count DESC, product_id)::INTEGER AS rank,
       product_id, recent_count, previous_count
FROM weeks WHERE recent_count > previous_count
QUALIFY rank <= 20
