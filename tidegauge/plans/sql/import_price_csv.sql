-- The last good line of the newest file, per series and day.
-- uses: price_file_lines
SELECT series, TRY_CAST(texts[1] AS DATE) AS close_date,
       TRY_CAST(texts[2] AS DOUBLE) AS price,
       TRY_CAST(texts[3] AS DOUBLE) AS market_cap,
       TRY_CAST(texts[4] AS DOUBLE) AS total_volume
FROM price_file_lines
WHERE is_good
QUALIFY row_number() OVER (PARTITION BY series, texts[1] ORDER BY file_id DESC, line_no DESC) = 1
