-- Each bar's change from the previous one, as gain and loss.
-- uses: bars
SELECT series, close_date,
       price - lag(price) OVER (PARTITION BY series ORDER BY n) AS price_change,
       greatest(price_change, 0) AS gain,
       greatest(0 - price_change, 0) AS loss
FROM bars
