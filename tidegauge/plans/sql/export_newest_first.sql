-- The lines of both exports, numbered from each series' newest day.
-- uses: sma, ingest_sentiment_index
SELECT 'sma' AS job, series, close_date AS row_date,
       row_number() OVER (PARTITION BY series ORDER BY close_date DESC) AS line_no,
       price, sma_10, sma_20, sma_50
FROM sma
UNION ALL BY NAME
SELECT 'ingest_sentiment_index' AS job, series, obs_date AS row_date,
       row_number() OVER (PARTITION BY series ORDER BY obs_date DESC) AS line_no,
       value_classification, numeric_sentiment
FROM ingest_sentiment_index
