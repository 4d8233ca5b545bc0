-- Correlation and beta against the broad index over 30 pairs of returns.
-- uses: bars
WITH levels AS (
    SELECT bar_date AS close_date, arg_max_null(if(isfinite(close_price), close_price, NULL), download_id) AS level
    FROM quote_bars
    WHERE series = 'idx-broad'
    GROUP BY bar_date
), pairs AS (
    SELECT series, close_date, price / lag(price) OVER w - 1 AS y, level / lag(level) OVER w - 1 AS x
    FROM bars JOIN levels USING (close_date)
    WHERE price > 0 AND level > 0
    WINDOW w AS (PARTITION BY series ORDER BY close_date)
)
SELECT series, close_date,
       if(min(x) OVER f < max(x) OVER f AND min(y) OVER f < max(y) OVER f, corr(y, x) OVER f, NULL)
           AS correlation,
       if(min(x) OVER f < max(x) OVER f, regr_slope(y, x) OVER f, NULL) AS beta
FROM pairs
WINDOW f AS (PARTITION BY series ORDER BY close_date ROWS 29 PRECEDING)
QUALIFY count(x) OVER f = 30
