-- Every pair of every well-formed array in the answered chart responses.
WITH arrays AS (
    SELECT payload_id, series, kind, unnest(['prices', 'market_caps', 'total_volumes']) AS name,
           TRY_CAST(payload AS JSON) AS body
    FROM (SELECT DISTINCT * FROM chart_payloads WHERE http_status = 200)
), listed AS (
    SELECT * EXCLUDE (body), json_extract(body -> name, '$[*]') AS pairs
    FROM arrays
    WHERE json_type(body -> name) = 'ARRAY'
), checked AS (
    SELECT * FROM listed
    WHERE len(pairs) = len(list_filter(pairs, lambda p:
        json_array_length(p) = 2 AND json_type(p, '$[0]') IN ('BIGINT', 'UBIGINT')
        AND json_type(p, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')))
), unnested AS (
    -- The added null pair stands for the array itself, which may be empty.
    SELECT * EXCLUDE (pairs), unnest(list_append(pairs, NULL)) AS pair, generate_subscripts(pairs, 1) AS pos
    FROM checked
)
SELECT payload_id, series, kind, name, pos, (pair ->> 0)::BIGINT AS ts_ms, (pair ->> 1)::DOUBLE AS value
FROM unnested
