-- How far each CSV price file is from the declared schema.
-- uses: price_file_headers, price_file_lines
SELECT file_id,
       coalesce(array_to_string(list_filter(required, lambda c: NOT list_contains(header, c)), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_filter(header, lambda c: NOT list_contains(required, c)), ','), '')
           AS extra_columns,
       len(lines[2:]) AS line_count,
       if(list_has_all(header, required), coalesce(bad, 0), NULL) AS bad_lines,
       coalesce(bad_lines = 0, false) AS conforms
FROM price_file_headers
LEFT JOIN (SELECT file_id, count(*) AS bad FROM price_file_lines WHERE NOT is_good GROUP BY file_id)
    USING (file_id)
