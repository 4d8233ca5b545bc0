-- The snapshot log, with NaN as null, and the usable responses that it lacked.
-- uses: usable_snapshots
SELECT payload_id, status_timestamp, if(isfinite(COLUMNS('^data_.*')), COLUMNS('^data_.*'), NULL) AS "\0"
FROM market_snapshots
UNION ALL
SELECT * FROM usable_snapshots ANTI JOIN market_snapshots USING (payload_id)
