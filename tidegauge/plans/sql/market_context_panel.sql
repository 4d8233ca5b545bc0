-- Recent closes beside their series' own readings and the latest market-wide ones.
-- uses: bars, ingest_asset_metric, ingest_sentiment_index, daily_transactions
-- uses: ingest_close_history, yoy_change, residual_dominance
SELECT b.series, close_date, price, mvrv, numeric_sentiment, total_transactions,
       (SELECT arg_max(close_price, bar_date) FROM ingest_close_history i
        WHERE i.series = 'idx-broad' AND bar_date <= close_date) AS index_close,
       (SELECT arg_max(yoy_pct, y.obs_date) FROM yoy_change y
        WHERE y.series = 'cpi-core' AND y.obs_date <= close_date) AS cpi_yoy_pct,
       (SELECT arg_max(r.others_dominance, (status_timestamp, payload_id)) FROM residual_dominance r
        WHERE status_timestamp <= close_date) AS others_dominance
FROM bars b
LEFT JOIN ingest_asset_metric m ON m.series = b.series AND m.obs_date = close_date
LEFT JOIN ingest_sentiment_index s ON s.series = b.series AND s.obs_date = close_date
LEFT JOIN daily_transactions t ON t.series = b.series AND t.block_date::DATE = close_date
WHERE close_date >= DATE '2025-03-21'
