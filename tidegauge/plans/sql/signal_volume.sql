-- Volume against the mean of the last seven labelled rows.
-- uses: panel_days, bars
SELECT series, close_date, total_volume,
       if(min(total_volume) OVER w = max(total_volume) OVER w,
          min(total_volume) OVER w, avg(total_volume) OVER w) AS volume_mean_7,
       if(total_volume > volume_mean_7,
          'BULLISH (Above average volume)', 'BEARISH (Below average volume)') AS signal
FROM panel_days JOIN bars USING (series, close_date)
WINDOW w AS (PARTITION BY series ORDER BY close_date ROWS 6 PRECEDING)
