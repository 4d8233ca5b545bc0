-- The 365 days of prices that each of the last seven runs saw. Run and name together are a series.
SELECT {'as_of': as_of, 'name': series} AS series, close_date,
       if(isfinite(price), price, NULL) AS price,
       if(isfinite(total_volume), total_volume, NULL) AS total_volume
FROM (SELECT *, DATE '2025-09-17' - unnest([0, 1, 2, 3, 4, 5, 6]) AS as_of FROM daily_prices)
WHERE close_date BETWEEN as_of - 365 AND as_of - 1
