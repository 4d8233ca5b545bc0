-- The percent change from twelve calendar months earlier.
-- uses: macro_levels, ingest_macro_series
SELECT m.*, p.obs_value AS prior_value, 100 * (m.obs_value / nullif(p.obs_value, 0) - 1) AS yoy_pct
FROM ingest_macro_series m
LEFT JOIN macro_levels p ON p.series = m.series AND p.obs_date = m.obs_date - INTERVAL 12 MONTH
