-- Each average is folded over so many bars that any older one would weigh less than 1e-20.
WITH averages AS (
    SELECT ticker, date,
           list_reduce(list(close) OVER (series ROWS 300 PRECEDING),
                       lambda ema, value: 2 / 13 * value + 11 / 13 * ema) AS ema_12,
           list_reduce(list(close) OVER (series ROWS 600 PRECEDING),
                       lambda ema, value: 2 / 27 * value + 25 / 27 * ema) AS ema_26
    FROM intraday
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT *, ema_12 - ema_26 AS macd,
       list_reduce(list(ema_12 - ema_26) OVER (series ROWS 250 PRECEDING),
                   lambda ema, value: 2 / 10 * value + 8 / 10 * ema) AS macd_signal
FROM averages
WINDOW series AS (PARTITION BY ticker ORDER BY date)
