-- The log return from the calendar day before, where both prices are positive.
-- uses: bars
SELECT b.series, b.close_date, b.price, ln(b.price / p.price) AS r
FROM bars b JOIN bars p ON p.series = b.series AND p.close_date = b.close_date - 1
WHERE b.price > 0 AND p.price > 0
