-- Every bar that can be labelled, however old.
-- uses: sma
SELECT series, close_date FROM sma WHERE sma_10 IS NOT NULL
