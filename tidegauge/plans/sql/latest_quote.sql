-- Each series' most recent priced quote.
-- uses: timed_points
SELECT series, point_id, ts, price, market_cap, total_volume
FROM timed_points
WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series ORDER BY ts DESC, point_id DESC) = 1
