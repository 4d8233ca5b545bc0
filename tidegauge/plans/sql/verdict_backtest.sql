-- The equity of trading each series by its verdicts, compounded step by step.
-- uses: scored_days as panel_days, sentiment_history, bars
WITH positions AS (
    SELECT series, close_date, lead(price) OVER w / price AS growth,
           coalesce(last_value(nullif(overall_sentiment, 'NEUTRAL') IGNORE NULLS) OVER w
                    IN ('BULLISH', 'STRONGLY BULLISH'), FALSE) AS held
    FROM sentiment_history JOIN bars USING (series, close_date)
    WHERE price > 0
    WINDOW w AS (PARTITION BY series ORDER BY close_date)
), steps AS (
    SELECT *, product(if(held, growth, 1)) OVER w AS equity, lag(held, 1, FALSE) OVER w AS was_held
    FROM positions
    WHERE growth IS NOT NULL
    WINDOW w AS (PARTITION BY series ORDER BY close_date)
), peaks AS (
    SELECT *, greatest(1, max(equity) OVER (PARTITION BY series ORDER BY close_date)) AS peak FROM steps
)
SELECT series, count(*) AS step_count, count(*) FILTER (held) AS held_steps,
       count(*) FILTER (held AND NOT was_held) AS entries, arg_max(equity, close_date) AS final_equity,
       product(growth) AS hold_equity, max(1 - equity / peak) AS max_drawdown
FROM peaks
GROUP BY series
