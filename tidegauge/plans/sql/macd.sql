-- MACD line, its span-9 average and their difference.
-- uses: bars, ema
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT series, close_date, n, ema_12 - ema_26 AS macd_line
    FROM ema JOIN bars USING (series, close_date)
), walk AS (
    SELECT *, macd_line AS signal_line FROM lines WHERE n = 1
    UNION ALL
    SELECT l.*, coalesce(0.8 * w.signal_line + 0.2 * l.macd_line, l.macd_line)
    FROM walk w JOIN lines l ON l.series = w.series AND l.n = w.n + 1
)
SELECT series, close_date, macd_line, signal_line, macd_line - signal_line AS histogram
FROM walk
