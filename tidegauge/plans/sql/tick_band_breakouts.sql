-- The ticks outside the bands of their last twenty.
-- uses: ticks
WITH banded AS (
    SELECT series, ts, price, avg(price) OVER w AS middle_band,
           middle_band + 2 * stddev_samp(price) OVER w AS upper_band,
           middle_band - 2 * stddev_samp(price) OVER w AS lower_band
    FROM ticks
    WINDOW w AS (PARTITION BY series ORDER BY n ROWS 19 PRECEDING)
    QUALIFY n >= 20 AND min(price) OVER w < max(price) OVER w
)
SELECT series, ts, if(price > upper_band, 'upper', 'lower') AS band_side, * EXCLUDE (series, ts)
FROM banded
WHERE price NOT BETWEEN lower_band AND upper_band
