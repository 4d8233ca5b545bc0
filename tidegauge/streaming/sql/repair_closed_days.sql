-- The closes of finished days that differ from the published ones once all quotes count.
-- uses: daily_close, stream_closed_days
SELECT * FROM daily_close WHERE close_date < DATE '2025-09-16'
EXCEPT
SELECT * FROM stream_closed_days
