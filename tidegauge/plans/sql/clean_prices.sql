-- The price table, with NaN as null.
SELECT series, close_date,
       if(isfinite(price), price, NULL) AS price,
       if(isfinite(market_cap), market_cap, NULL) AS market_cap,
       if(isfinite(total_volume), total_volume, NULL) AS total_volume
FROM daily_prices
