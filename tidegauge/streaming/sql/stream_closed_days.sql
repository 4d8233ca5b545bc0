-- The closes of finished days, from the quotes that came within an hour of the day's end.
-- uses: timed_points
SELECT series, day - 1 AS close_date,
       arg_max(price, (ts, point_id)) AS price,
       arg_max(market_cap, (ts, point_id)) AS market_cap,
       arg_max(total_volume, (ts, point_id)) AS total_volume
FROM timed_points
WHERE day < DATE '2025-09-17' AND timezone('UTC', received_at) < day + INTERVAL 25 HOUR
GROUP BY series, day
