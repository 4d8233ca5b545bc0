-- The days on which the two sources of coin closes differ by more than 1%.
-- uses: clean_prices, coin_closes
SELECT p.series, close_date, price, close_price, 100 * (close_price - price) / price AS diff_pct
FROM clean_prices p JOIN coin_closes c ON c.series = p.series AND c.bar_date = p.close_date
WHERE price > 0 AND close_price > 0 AND abs(diff_pct) > 1
