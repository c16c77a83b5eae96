SELECT ticker, date, close,
       greatest(close, max(close) OVER earlier) AS high_52w,
       least(close, min(close) OVER earlier) AS low_52w,
       coalesce(close > max(close) OVER earlier, false) AS new_high,
       coalesce(close < min(close) OVER earlier, false) AS new_low
FROM daily
WINDOW earlier AS (PARTITION BY ticker ORDER BY date
                   RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
