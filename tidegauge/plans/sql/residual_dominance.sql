-- The market share outside the two majors.
-- uses: clean_snapshots
SELECT payload_id, status_timestamp, data_eth_dominance, data_btc_dominance,
       100 - (data_eth_dominance + data_btc_dominance) AS others_dominance
FROM clean_snapshots
