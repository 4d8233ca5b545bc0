-- Each day's ten largest assets and the rest.
-- uses: bars
WITH ranked AS (
    SELECT *, least(row_number() OVER (PARTITION BY close_date ORDER BY market_cap DESC, series), 11)::INT
                  AS cap_rank,
           sum(market_cap) OVER (PARTITION BY close_date) AS total
    FROM bars
    WHERE market_cap > 0
)
SELECT close_date, cap_rank, if(cap_rank <= 10, min(series), NULL) AS series, count(*) AS series_count,
       sum(market_cap) AS market_cap, 100 * sum(market_cap) / max(total) AS dominance_pct
FROM ranked
GROUP BY close_date, cap_rank
