-- How often each label was followed by a move in its direction.
-- uses: family_signals, forward_returns
SELECT signal_label, horizon_days,
       count(*) AS observations,
       count(*) FILTER (if(signal_label LIKE 'BULLISH%', change > 0, change < 0)) AS hits,
       hits / observations AS hit_rate,
       avg(change) AS mean_return
FROM (SELECT series, close_date, unnest(string_split(signal, '; ')) AS signal_label FROM family_signals)
JOIN forward_returns USING (series, close_date)
GROUP BY signal_label, horizon_days
