-- Each series' latest panel row.
-- uses: indicator_panel
SELECT * EXCLUDE (market_cap, total_volume)
FROM indicator_panel
QUALIFY close_date = max(close_date) OVER (PARTITION BY series)
