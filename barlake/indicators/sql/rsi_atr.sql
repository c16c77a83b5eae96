WITH moves AS (
    SELECT ticker, date, bar_no,
           [list(greatest(close - previous_close, 0)) OVER so_far,
            list(greatest(previous_close - close, 0)) OVER so_far,
            list(greatest(high - low, abs(high - previous_close), abs(low - previous_close)))
                OVER so_far] AS histories
    FROM daily
    WHERE bar_no > 1
    WINDOW so_far AS (PARTITION BY ticker ORDER BY date)
), smoothed AS (
    SELECT ticker, date,
           list_transform(histories, lambda history: list_reduce(
               history[15:], lambda mean, value: (13 * mean + value) / 14, list_avg(history[:14])
           )) AS means,
           means[1] AS gain, means[2] AS loss, means[3] AS true_range
    FROM moves
    WHERE bar_no >= 15
)
SELECT ticker, date, 100 * gain / nullif(gain + loss, 0) AS rsi_14, true_range AS atr_14
FROM daily LEFT JOIN smoothed USING (ticker, date)
