-- Each month's best crossover of the months before, with a row per candidate pair of spans.
-- uses: ema
WITH averages AS (
    SELECT series, close_date, price, unnest([9, 12, 26, 20, 50, 200]) AS span,
           unnest([ema_9, ema_12, ema_26, ema_20, ema_50, ema_200]) AS average
    FROM ema
    WHERE price > 0
), steps AS (
    SELECT series, date_trunc('month', close_date)::DATE AS month_start,
           f.span AS fast_span, s.span AS slow_span, price / lag(price) OVER w AS growth,
           lag(f.average - s.average > 1e-9 * price) OVER w AS held
    FROM averages f JOIN averages s USING (series, close_date, price)
    WHERE f.span < s.span
    WINDOW w AS (PARTITION BY series, f.span, s.span ORDER BY close_date)
), months AS (
    SELECT series, month_start, fast_span, slow_span,
           product(if(held, growth, 1)) AS month_growth, product(growth) AS hold_growth
    FROM steps
    WHERE growth IS NOT NULL
    GROUP BY ALL
), records AS (
    SELECT *, product(month_growth) OVER (
        PARTITION BY series, fast_span, slow_span ORDER BY month_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past_growth
    FROM months
), leaders AS (
    SELECT * FROM records
    QUALIFY past_growth >= (1 - 1e-9) * max(past_growth) OVER (PARTITION BY series, month_start)
)
SELECT series, month_start, fast_span, slow_span, past_growth, month_growth, hold_growth
FROM leaders
QUALIFY row_number() OVER (PARTITION BY series, month_start ORDER BY fast_span, slow_span) = 1
