-- The last price of every week from a series' first to its last.
-- uses: bars
WITH weeks AS (
    SELECT series, date_trunc('week', close_date)::DATE + 6 AS week_end,
           arg_max(price, close_date) AS close_price
    FROM bars
    GROUP BY ALL
), calendar AS (
    SELECT series, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM weeks
    GROUP BY series
)
SELECT * FROM calendar LEFT JOIN weeks USING (series, week_end)
