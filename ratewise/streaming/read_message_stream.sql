-- Every log record once, unchanged.
SELECT seq, arrived_at, value FROM rating_log
