-- Runs of calendar days without a price.
-- uses: bars
WITH calendar AS (
    SELECT series,
           unnest(generate_series(min(close_date), DATE '2025-09-16', INTERVAL 1 DAY))::DATE AS close_date
    FROM bars
    WHERE price IS NOT NULL
    GROUP BY series
), unpriced AS (
    SELECT *, close_date - (row_number() OVER (PARTITION BY series ORDER BY close_date))::INT AS island
    FROM calendar LEFT JOIN bars USING (series, close_date)
    WHERE price IS NULL
)
SELECT series, min(close_date) AS gap_start, max(close_date) AS gap_end, count(*)::INT AS gap_days,
       (count(*) - count(n))::INT AS absent_days, gap_end = DATE '2025-09-16' AS is_open
FROM unpriced
GROUP BY series, island
