-- Every close against the 50-week average of the week before.
-- uses: bars, weekly_sma
SELECT b.series, close_date, week_end, price, sma50_close,
       price / nullif(sma50_close, 0) AS price_ratio, price > sma50_close AS is_above
FROM bars b
JOIN weekly_sma w ON w.series = b.series AND w.week_end = date_trunc('week', close_date)::DATE - 1
WHERE price IS NOT NULL AND sma50_close IS NOT NULL
