-- Bands two sample standard deviations around the mean of twenty prices.
-- uses: sma
WITH frames AS (
    SELECT series, close_date, price,
           if(count(price) OVER w = 20, sma_20, NULL) AS middle_band,
           stddev_samp(price) OVER w AS deviation,
           min(price) OVER w = max(price) OVER w AS is_flat
    FROM sma
    WINDOW w AS (PARTITION BY series ORDER BY close_date ROWS 19 PRECEDING)
)
SELECT series, close_date, price, middle_band,
       middle_band + if(is_flat, 0, 2 * deviation) AS upper_band,
       middle_band - if(is_flat, 0, 2 * deviation) AS lower_band,
       upper_band - lower_band AS bb_width,
       (price - lower_band) / nullif(bb_width, 0) AS percent_b
FROM frames
