-- The newest MVRV per series and day, from responses without a bad record.
WITH listed AS (
    SELECT DISTINCT payload_id, series, json_extract(TRY_CAST(payload AS JSON), '$.data[*]') AS items
    FROM metric_payloads
    WHERE http_status = 200
), texts AS (
    SELECT payload_id, series, pos, item ->> 'time' AS stamp, item ->> 'CapMVRVCur' AS number
    FROM (SELECT payload_id, series, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM listed)
), sound AS (
    SELECT payload_id, series, pos,
           if(regexp_matches(stamp, ':\d\d(\.\d+)?[+-]\d\d'),
              timezone('UTC', TRY_CAST(stamp AS TIMESTAMPTZ)), TRY_CAST(stamp AS TIMESTAMP))::DATE AS obs_date,
           if(regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              TRY_CAST(number AS DOUBLE), NULL) AS mvrv
    FROM texts
    QUALIFY bool_and(obs_date IS NOT NULL AND mvrv IS NOT NULL) OVER (PARTITION BY payload_id)
)
SELECT series, obs_date, arg_max(mvrv, (payload_id, pos)) AS mvrv
FROM sound
WHERE obs_date BETWEEN DATE '2020-01-01' AND DATE '2025-09-17'
GROUP BY series, obs_date
