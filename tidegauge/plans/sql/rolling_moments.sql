-- Mean and sample standard deviation of 200 prices.
-- uses: bars
SELECT series, close_date, price,
       if(count(price) OVER w = 200, avg(price) OVER w, NULL) AS rolling_mean,
       if(count(price) OVER w = 200, stddev_samp(price) OVER w, NULL) AS rolling_std
FROM bars
WINDOW w AS (PARTITION BY series ORDER BY n ROWS 199 PRECEDING)
