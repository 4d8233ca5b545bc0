-- One year of equity index closes, from the newest download of each day.
SELECT series, bar_date, arg_max_null(if(isfinite(close_price), close_price, NULL), download_id) AS close_price
FROM quote_bars
WHERE kind = 'index' AND bar_date BETWEEN DATE '2024-09-17' AND DATE '2025-09-17'
GROUP BY series, bar_date
