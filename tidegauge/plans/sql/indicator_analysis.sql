-- The formatted values and the signal of each family on a series' latest day.
-- uses: indicator_panel, family_signals
WITH latest AS (
    SELECT indicator_panel.*, volume_mean_7
    FROM indicator_panel JOIN signal_volume USING (series, close_date)
    QUALIFY close_date = max(close_date) OVER (PARTITION BY series)
), printable AS (
    SELECT series, close_date, coalesce(COLUMNS(* EXCLUDE (series, close_date)), 'NaN'::DOUBLE) FROM latest
)
SELECT series, family_no, close_date,
       ['Moving Averages', 'Exponential Moving Averages', 'RSI', 'MACD', 'Bollinger Bands', 'Volume'][family_no]
           AS family,
       [format('SMA-10: ${:,.2f}, SMA-20: ${:,.2f}, SMA-50: ${:,.2f}', sma_10, sma_20, sma_50),
        format('EMA-12: ${:,.2f}, EMA-26: ${:,.2f}, EMA-20: ${:,.2f}', ema_12, ema_26, ema_20),
        format('RSI-14: {:.1f}', rsi_14),
        format('MACD: {:.2f}, Signal: {:.2f}, Histogram: {:.2f}', macd_line, signal_line, histogram),
        format('Upper: ${:,.2f}, Lower: ${:,.2f}, Position: {:.2f}', upper_band, lower_band, percent_b),
        format('Current: {:,.0f}, 7-day avg: {:,.0f}', round_even(total_volume, 0), round_even(volume_mean_7, 0))
       ][family_no] AS interpretation,
       signal
FROM printable JOIN family_signals USING (series, close_date)
