-- Simple moving averages. The mean of equal prices is that price, whatever a sum rounds to.
-- uses: bars
SELECT series, close_date, price,
       if(min(price) OVER w10 = max(price) OVER w10, min(price) OVER w10, avg(price) OVER w10) AS sma_10,
       if(min(price) OVER w20 = max(price) OVER w20, min(price) OVER w20, avg(price) OVER w20) AS sma_20,
       if(min(price) OVER w50 = max(price) OVER w50, min(price) OVER w50, avg(price) OVER w50) AS sma_50
FROM bars
WINDOW w10 AS (PARTITION BY series ORDER BY n ROWS 9 PRECEDING),
       w20 AS (PARTITION BY series ORDER BY n ROWS 19 PRECEDING),
       w50 AS (PARTITION BY series ORDER BY n ROWS 49 PRECEDING)
