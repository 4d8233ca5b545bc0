-- The mean of 50 weekly closes, none of them missing.
-- uses: coin_closes
WITH weeks AS (
    SELECT series, date_trunc('week', bar_date)::DATE + 6 AS week_end, arg_max(close_price, bar_date) AS close
    FROM coin_closes
    WHERE bar_date BETWEEN DATE '2020-09-17' AND DATE '2025-09-17'
    GROUP BY ALL
), calendar AS (
    SELECT series, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM weeks
    GROUP BY series
)
SELECT series, week_end, if(count(close) OVER w = 50, avg(close) OVER w, NULL) AS sma50_close
FROM calendar LEFT JOIN weeks USING (series, week_end)
WINDOW w AS (PARTITION BY series ORDER BY week_end ROWS 49 PRECEDING)
