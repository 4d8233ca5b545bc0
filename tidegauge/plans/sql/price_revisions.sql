-- The prices that a later response restated.
-- uses: align_metrics
SELECT series, ts_ms, payload_id,
       lag(payload_id) OVER w AS previous_payload_id,
       lag(price) OVER w AS old_price,
       price AS new_price,
       100 * (new_price - old_price) / nullif(old_price, 0) AS change_pct
FROM align_metrics
WHERE price IS NOT NULL
WINDOW w AS (PARTITION BY series, ts_ms ORDER BY payload_id)
QUALIFY new_price <> old_price
