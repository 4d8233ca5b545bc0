-- One price per series and instant, numbered in order of time.
-- uses: timed_points
SELECT series, ts, arg_max(price, point_id) AS price,
       row_number() OVER (PARTITION BY series ORDER BY ts) AS n
FROM timed_points
WHERE price IS NOT NULL
GROUP BY series, ts
