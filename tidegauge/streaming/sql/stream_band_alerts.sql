-- The quotes outside the previous day's bands, per series, day and side.
-- uses: timed_points, bollinger_bands
SELECT p.series, day AS alert_date,
       if(p.price > upper_band, 'upper', 'lower') AS band_side,
       if(p.price > upper_band, upper_band, lower_band) AS band_value,
       count(DISTINCT point_id) AS breach_count,
       min(ts) AS first_ts,
       arg_min(p.price, (ts, point_id)) AS first_price
FROM timed_points p JOIN bollinger_bands b ON b.series = p.series AND b.close_date = day - 1
WHERE p.price NOT BETWEEN lower_band AND upper_band
GROUP BY ALL
