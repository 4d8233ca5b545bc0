-- Coin closes, from the newest download of each day.
SELECT series, bar_date, arg_max_null(if(isfinite(close_price), close_price, NULL), download_id) AS close_price
FROM quote_bars
WHERE kind = 'coin'
GROUP BY series, bar_date
