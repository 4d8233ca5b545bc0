-- The newest level of each series and month, from responses without a bad date.
WITH listed AS (
    SELECT DISTINCT payload_id, series,
           json_extract(TRY_CAST(payload AS JSON), '$.observations[*]') AS items
    FROM macro_payloads
    WHERE http_status = 200
), sound AS (
    SELECT payload_id, series, pos,
           TRY_CAST(regexp_extract(item ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS obs_date,
           TRY_CAST(regexp_extract(item ->> 'value', '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
               AS obs_value
    FROM (SELECT payload_id, series, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM listed)
    QUALIFY bool_and(obs_date IS NOT NULL) OVER (PARTITION BY payload_id)
)
SELECT series, obs_date, arg_max_null(obs_value, (payload_id, pos)) AS obs_value
FROM sound
GROUP BY series, obs_date
