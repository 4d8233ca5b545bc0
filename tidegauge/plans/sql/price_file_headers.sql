-- The non-empty lines and the header of every CSV price file.
SELECT file_id, series,
       list_filter(string_split(replace(csv_text, e'\r\n', e'\n'), e'\n'), lambda l: l <> '') AS lines,
       coalesce(string_split(lines[1], ','), []) AS header,
       ['timestamp', 'price', 'market_cap', 'total_volume'] AS required
FROM price_exports
