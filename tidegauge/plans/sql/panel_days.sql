-- The bars that the signals label.
-- uses: sma
SELECT series, close_date FROM sma WHERE close_date >= DATE '2025-03-21' AND sma_10 IS NOT NULL
