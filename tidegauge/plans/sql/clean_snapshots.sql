-- The snapshot log, with NaN as null.
SELECT payload_id, status_timestamp, if(isfinite(COLUMNS('^data_.*')), COLUMNS('^data_.*'), NULL) AS "\0"
FROM market_snapshots
