-- In the end the stream's table equals a full load.
-- uses: ingest_market_chart
SELECT * FROM ingest_market_chart
