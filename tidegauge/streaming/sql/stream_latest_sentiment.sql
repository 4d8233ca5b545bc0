-- In the end the board shows the daily verdicts.
-- uses: overall_sentiment
SELECT * EXCLUDE (summary) FROM overall_sentiment
