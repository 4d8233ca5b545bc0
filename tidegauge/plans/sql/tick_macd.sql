-- Exponential averages and MACD, one tick after another.
-- uses: ticks
WITH RECURSIVE walk AS (
    SELECT series, ts, n, price, price AS ema_12, price AS ema_26, price AS ema_200,
           0::DOUBLE AS macd_line, 0::DOUBLE AS signal_line
    FROM ticks
    WHERE n = 1
    UNION ALL
    SELECT t.series, t.ts, t.n, t.price,
           w.ema_12 + 2 / 13 * (t.price - w.ema_12) AS fast,
           w.ema_26 + 2 / 27 * (t.price - w.ema_26) AS slow,
           w.ema_200 + 2 / 201 * (t.price - w.ema_200),
           fast - slow,
           0.8 * w.signal_line + 0.2 * (fast - slow)
    FROM walk w JOIN ticks t ON t.series = w.series AND t.n = w.n + 1
)
SELECT * EXCLUDE (n), macd_line - signal_line AS histogram FROM walk
