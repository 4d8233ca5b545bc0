-- Each feed's responses per day, by what is wrong with them.
WITH landed AS (
    SELECT 'chart' AS feed, ['prices', 'market_caps', 'total_volumes'] AS needed, * FROM chart_payloads
    UNION ALL BY NAME SELECT 'metric' AS feed, ['data'] AS needed, * FROM metric_payloads
    UNION ALL BY NAME SELECT 'sentiment' AS feed, ['data'] AS needed, * FROM sentiment_payloads
    UNION ALL BY NAME SELECT 'macro' AS feed, ['observations'] AS needed, * FROM macro_payloads
    UNION ALL BY NAME SELECT 'snapshot' AS feed, ['data'] AS needed, * FROM snapshot_payloads
), classified AS (
    SELECT feed, timezone('UTC', fetched_at)::DATE AS fetch_date, payload_id,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 1
                WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 2
                WHEN len(list_filter(needed, lambda name: (body ->> name) IS NULL)) > 0 THEN 3
                ELSE 4 END AS class
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM landed)
)
SELECT feed, fetch_date,
       count(DISTINCT payload_id) AS responses,
       count(*) - count(DISTINCT payload_id) AS redelivered,
       count(DISTINCT payload_id) FILTER (class = 1) AS http_failed,
       count(DISTINCT payload_id) FILTER (class = 2) AS malformed,
       count(DISTINCT payload_id) FILTER (class = 3) AS incomplete,
       count(DISTINCT payload_id) FILTER (class = 4) AS well_formed
FROM classified
GROUP BY feed, fetch_date
