-- Least squares on two lags, solved by taking the nearer lag out of the other.
-- uses: log_returns
WITH samples AS (
    SELECT d.*, a.r AS r1, b.r AS r2,
           r2 - regr_slope(b.r, a.r) OVER (PARTITION BY d.series) * r1 AS r2_alone
    FROM log_returns d
    JOIN log_returns a ON a.series = d.series AND a.close_date = d.close_date - 1
    JOIN log_returns b ON b.series = d.series AND b.close_date = d.close_date - 2
), fitted AS (
    SELECT series, count(*) AS sample_count, max(close_date) + 1 AS forecast_date,
           if(var_pop(if(isfinite(r2_alone), r2_alone, NULL)) > greatest(1e-28, 1e-12 * var_pop(r2)),
              regr_slope(r, if(isfinite(r2_alone), r2_alone, NULL)), NULL) AS lag_2,
           regr_slope(r, r1) - lag_2 * regr_slope(r2, r1) AS lag_1,
           avg(r) - lag_1 * avg(r1) - lag_2 * avg(r2) AS intercept,
           arg_max({'price': price, 'r': r, 'r1': r1}, close_date) AS latest
    FROM samples
    GROUP BY series
    HAVING count(*) >= 60
)
SELECT series, sample_count, intercept, lag_1, lag_2, forecast_date,
       latest.price * exp(intercept + lag_1 * latest.r + lag_2 * latest.r1) AS forecast_price
FROM fitted
