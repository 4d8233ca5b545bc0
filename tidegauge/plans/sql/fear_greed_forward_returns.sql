-- Returns after each level of fear or greed.
-- uses: ingest_sentiment_index, forward_returns
SELECT numeric_sentiment, horizon_days,
       count(*) AS observations,
       avg(change) AS mean_return,
       median(change) AS median_return,
       count(*) FILTER (change > 0) / count(*) AS share_up
FROM ingest_sentiment_index s
JOIN forward_returns r ON r.series = s.series AND r.close_date = s.obs_date
WHERE numeric_sentiment IS NOT NULL
GROUP BY numeric_sentiment, horizon_days
