-- The data lines of the files that have all required columns, and whether each is good.
-- uses: price_file_headers
WITH numbered AS (
    SELECT file_id, series, header, required,
           string_split(unnest(lines[2:]), ',') AS fields, generate_subscripts(lines[2:], 1) AS line_no
    FROM price_file_headers
    WHERE list_has_all(header, required)
), picked AS (
    SELECT *, list_transform(required, lambda name: fields[list_position(header, name)]) AS texts
    FROM numbered
)
SELECT file_id, series, line_no, texts,
       len(fields) = len(header)
           AND regexp_full_match(texts[1], '\d{4}-\d\d-\d\d') AND TRY_CAST(texts[1] AS DATE) IS NOT NULL
           AND list_bool_and(list_transform(texts[2:], lambda t:
                   regexp_full_match(t, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?'))) AS is_good
FROM picked
