-- Market cap outside the two majors relative to btc's.
-- uses: enrich_snapshots
SELECT payload_id, status_timestamp,
       (data_quote_usd_total_market_cap - (btc_cap + eth_cap)) / nullif(btc_cap, 0)
           AS total_three_divided_btc
FROM enrich_snapshots
