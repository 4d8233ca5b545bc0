-- The newest label of each series' 365 newest days, from responses without a bad timestamp.
WITH listed AS (
    SELECT DISTINCT payload_id, series, json_extract(TRY_CAST(payload AS JSON), '$.data[*]') AS items
    FROM sentiment_payloads
    WHERE http_status = 200
), sound AS (
    SELECT payload_id, series, pos, item ->> 'value_classification' AS label,
           TRY_CAST(regexp_extract(item ->> 'timestamp', '^[+-]?\d+$') AS BIGINT) AS seconds
    FROM (SELECT payload_id, series, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM listed)
    QUALIFY bool_and(seconds IS NOT NULL) OVER (PARTITION BY payload_id)
), daily AS (
    SELECT series, epoch_ms(seconds * 1000)::DATE AS obs_date,
           arg_max_null(label, (payload_id, seconds, pos)) AS value_classification
    FROM sound
    GROUP BY ALL
)
SELECT *,
       list_position(['Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed'], value_classification)::BIGINT
           AS numeric_sentiment
FROM daily
QUALIFY row_number() OVER (PARTITION BY series ORDER BY obs_date DESC) <= 365
