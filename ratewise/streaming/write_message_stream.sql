-- Every log record emitted under the constant key.
SELECT seq, 'logProcessor' AS key, value FROM rating_log
