-- The price table with the corrections from CSV files applied.
-- uses: import_price_csv
SELECT series, close_date, coalesce(c.price, if(isfinite(p.price), p.price, NULL)) AS price,
       c.price IS NOT NULL AS is_corrected
FROM daily_prices p
FULL JOIN (SELECT * FROM import_price_csv WHERE price IS NOT NULL) c USING (series, close_date)
