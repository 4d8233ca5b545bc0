-- The return over exactly 1, 7 and 30 days after each bar.
-- uses: bars
SELECT b.series, b.close_date, b.horizon_days, later.price / b.price - 1 AS change
FROM (SELECT *, unnest([1, 7, 30]) AS horizon_days FROM bars) b
JOIN bars later ON later.series = b.series AND later.close_date = b.close_date + b.horizon_days
WHERE b.price > 0 AND later.price > 0
