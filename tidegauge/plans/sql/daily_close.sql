-- The last known value of each measure per series and close date.
-- uses: timed_points
SELECT series, day - 1 AS close_date,
       arg_max(price, (ts, point_id)) AS price,
       arg_max(market_cap, (ts, point_id)) AS market_cap,
       arg_max(total_volume, (ts, point_id)) AS total_volume
FROM timed_points
GROUP BY series, day
