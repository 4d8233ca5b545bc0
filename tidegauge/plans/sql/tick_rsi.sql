-- The relative strength index, one tick after another.
-- uses: ticks
WITH RECURSIVE walk AS (
    SELECT series, ts, n, price, 0::DOUBLE AS gain, 0::DOUBLE AS loss FROM ticks WHERE n = 1
    UNION ALL
    SELECT t.series, t.ts, t.n, t.price,
           13 / 15 * w.gain + 2 / 15 * greatest(t.price - w.price, 0),
           13 / 15 * w.loss + 2 / 15 * greatest(w.price - t.price, 0)
    FROM walk w JOIN ticks t ON t.series = w.series AND t.n = w.n + 1
)
SELECT series, ts, 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM walk
