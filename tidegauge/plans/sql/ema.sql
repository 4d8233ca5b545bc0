-- Exponential moving averages, one bar after another.
-- uses: bars
WITH RECURSIVE walk AS (
    SELECT series, close_date, n, price, 0 AS gap, [price, price, price, price, price, price] AS e
    FROM bars
    WHERE n = 1
    UNION ALL
    SELECT b.series, b.close_date, b.n, b.price, if(b.price IS NULL, w.gap + 1, 0),
           list_transform([2 / 10, 2 / 13, 2 / 27, 2 / 21, 2 / 51, 2 / 201], lambda a, i:
               CASE WHEN b.price IS NULL OR w.e[i] IS NULL OR b.price = w.e[i]
                    THEN coalesce(w.e[i], b.price)
                    ELSE (pow(1 - a, w.gap + 1) * w.e[i] + a * b.price) / (pow(1 - a, w.gap + 1) + a)
               END)
    FROM walk w JOIN bars b ON b.series = w.series AND b.n = w.n + 1
)
SELECT series, close_date, price,
       e[1] AS ema_9, e[2] AS ema_12, e[3] AS ema_26, e[4] AS ema_20, e[5] AS ema_50, e[6] AS ema_200
FROM walk
