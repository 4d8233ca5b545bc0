-- Each MVRV reading against its series' readings so far.
-- uses: ingest_asset_metric
SELECT series, obs_date, mvrv, count(*) OVER w AS readings,
       if(min(mvrv) OVER w < max(mvrv) OVER w, (mvrv - avg(mvrv) OVER w) / stddev_samp(mvrv) OVER w, NULL)
           AS zscore
FROM ingest_asset_metric
WINDOW w AS (PARTITION BY series ORDER BY obs_date)
