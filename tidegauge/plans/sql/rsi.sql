-- Relative strength index from span-14 averages of gain and loss.
-- uses: bars, price_change
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT series, close_date, n, gain, loss FROM price_change JOIN bars USING (series, close_date)
), walk AS (
    SELECT * FROM moves WHERE n = 1
    UNION ALL
    SELECT m.series, m.close_date, m.n,
           13 / 15 * w.gain + 2 / 15 * m.gain, 13 / 15 * w.loss + 2 / 15 * m.loss
    FROM walk w JOIN moves m ON m.series = w.series AND m.n = w.n + 1
)
SELECT series, close_date, 100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM walk
