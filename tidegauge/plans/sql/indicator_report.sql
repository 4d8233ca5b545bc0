-- The text of each series' report.
-- uses: overall_sentiment, indicator_analysis
WITH sections AS (
    SELECT series, repeat('=', 80) AS rule,
           string_agg(concat_ws(e'\n', '', upper(family) || ':', '  Values: ' || interpretation,
                                '  Signal: ' || signal), e'\n' ORDER BY family_no) AS body
    FROM indicator_analysis
    GROUP BY series
)
SELECT series, close_date,
       concat_ws(e'\n', rule, rule, series || ' Technical Analysis Report',
                 'Analysis Date: 2025-09-17 09:00:00', 'Latest Closing Date: ' || close_date,
                 format('Last Closing Price: ${:,.2f}', coalesce(price, 'NaN'::DOUBLE)), rule,
                 body, '', rule, 'SUMMARY: ' || summary, rule, rule, '') AS report
FROM overall_sentiment JOIN sections USING (series)
