-- Runs of rows with the same verdict.
-- uses: sentiment_history
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY close_date)
            - row_number() OVER (PARTITION BY series, overall_sentiment ORDER BY close_date) AS island
    FROM sentiment_history
)
SELECT series, min(close_date) AS spell_start, max(close_date) AS spell_end, overall_sentiment,
       lag(overall_sentiment) OVER (PARTITION BY series ORDER BY min(close_date)) AS previous_sentiment,
       count(*) AS row_count
FROM islands
GROUP BY series, overall_sentiment, island
