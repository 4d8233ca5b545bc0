-- The price table after the newest responses are merged into it.
-- uses: clean_prices, reload_market_chart_partitioned
SELECT series, close_date,
       coalesce(i.price, s.price) AS price,
       coalesce(i.market_cap, s.market_cap) AS market_cap,
       coalesce(i.total_volume, s.total_volume) AS total_volume,
       CASE WHEN s.series IS NULL THEN 'inserted' WHEN i.series IS NULL THEN 'kept' ELSE 'updated' END
           AS merge_action
FROM clean_prices s FULL JOIN reload_market_chart_partitioned i USING (series, close_date)
