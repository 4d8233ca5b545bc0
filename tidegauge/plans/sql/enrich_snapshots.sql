-- Every snapshot beside the majors' market caps of its day.
-- uses: clean_snapshots, clean_prices
SELECT *,
       (SELECT market_cap FROM clean_prices WHERE series = 'btc' AND close_date = status_timestamp) AS btc_cap,
       (SELECT market_cap FROM clean_prices WHERE series = 'eth' AND close_date = status_timestamp) AS eth_cap
FROM clean_snapshots
