-- Every leaf path of the snapshot responses.
WITH RECURSIVE nodes AS (
    SELECT payload_id, timezone('UTC', fetched_at)::DATE AS day, NULL::VARCHAR AS path,
           TRY_CAST(payload AS JSON) AS node
    FROM snapshot_payloads
    WHERE http_status = 200
    UNION ALL
    SELECT payload_id, day, concat_ws('_', n.path, member.key), member.value
    FROM (SELECT * FROM nodes WHERE json_type(node) = 'OBJECT') n, LATERAL json_each(n.node) member
)
SELECT path AS field_path,
       count(DISTINCT payload_id) AS responses,
       count(DISTINCT payload_id) FILTER (json_type(node) <> 'NULL') AS non_null,
       min(day) AS first_seen, max(day) AS last_seen
FROM nodes
WHERE path IS NOT NULL AND json_type(node) IS DISTINCT FROM 'OBJECT'
GROUP BY path
