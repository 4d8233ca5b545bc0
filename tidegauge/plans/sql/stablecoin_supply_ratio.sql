-- Daily stablecoin supply against btc's market cap.
-- uses: clean_prices, ingest_stablecoin_chart
SELECT s.close_date, count(*) AS stablecoin_count, sum(s.market_cap) AS stablecoin_cap,
       max(btc.market_cap) AS btc_cap, btc_cap / stablecoin_cap AS supply_ratio
FROM ingest_stablecoin_chart s
LEFT JOIN clean_prices btc ON btc.series = 'btc' AND btc.close_date = s.close_date
WHERE s.market_cap > 0
GROUP BY s.close_date
