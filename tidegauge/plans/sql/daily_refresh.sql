-- What each of the sixteen tables holds, the derived ones resting on this run's loads.
-- uses: ingest_market_chart as clean_prices, ingest_global_metrics as clean_snapshots
-- uses: reload_market_chart_partitioned, ingest_stablecoin_chart, ingest_asset_metric
-- uses: ingest_sentiment_index, ingest_close_history, daily_transactions, weekly_sma
-- uses: sma, ema, macd, rsi, bollinger_bands, residual_dominance, ex_majors_ratio
WITH stored (job, day, cells) AS (
    SELECT 'daily_transactions', block_date::DATE, to_json(t) FROM daily_transactions t
    UNION ALL SELECT 'ingest_market_chart', close_date, to_json(t) FROM ingest_market_chart t
    UNION ALL SELECT 'sma', close_date, to_json(t) FROM sma t
    UNION ALL SELECT 'ema', close_date, to_json(t) FROM ema t
    UNION ALL SELECT 'macd', close_date, to_json(t) FROM macd t
    UNION ALL SELECT 'rsi', close_date, to_json(t) FROM rsi t
    UNION ALL SELECT 'bollinger_bands', close_date, to_json(t) FROM bollinger_bands t
    UNION ALL SELECT 'reload_market_chart_partitioned', close_date, to_json(t) FROM reload_market_chart_partitioned t
    UNION ALL SELECT 'ingest_stablecoin_chart', close_date, to_json(t) FROM ingest_stablecoin_chart t
    UNION ALL SELECT 'ingest_global_metrics', status_timestamp, to_json(t) FROM ingest_global_metrics t
    UNION ALL SELECT 'ingest_asset_metric', obs_date, to_json(t) FROM ingest_asset_metric t
    UNION ALL SELECT 'residual_dominance', status_timestamp, to_json(t) FROM residual_dominance t
    UNION ALL SELECT 'ex_majors_ratio', status_timestamp, to_json(t) FROM ex_majors_ratio t
    UNION ALL SELECT 'ingest_sentiment_index', obs_date, to_json(t) FROM ingest_sentiment_index t
    UNION ALL SELECT 'ingest_close_history', bar_date, to_json(t) FROM ingest_close_history t
    UNION ALL SELECT 'weekly_sma', week_end, to_json(t) FROM weekly_sma t
)
SELECT job, count(*) AS row_count,
       count(*) FILTER (NOT list_contains(json_type(cells, '$.*'), 'NULL')) AS complete_rows,
       min(day) AS first_date, max(day) AS last_date
FROM stored
GROUP BY job
