-- Each day's ticks and spikes, and its prices without the spikes.
-- uses: ticks
WITH framed AS (
    SELECT *, median(price) OVER w AS middle, count(*) OVER w AS frame_size
    FROM ticks
    WINDOW w AS (PARTITION BY series ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
), judged AS (
    SELECT *, frame_size >= 3 AND middle > 0 AND price NOT BETWEEN middle / 4 AND middle * 4 AS spike
    FROM framed
)
SELECT series, timezone('UTC', ts)::DATE - 1 AS close_date,
       count(*) AS tick_count, count(*) FILTER (spike) AS spike_count,
       min(price) FILTER (NOT spike) AS low_price, max(price) FILTER (NOT spike) AS high_price,
       arg_max(price, ts) FILTER (NOT spike) AS price
FROM judged
GROUP BY ALL
