SELECT ticker, trade_day, count(*) AS bar_count, sqrt(sum(move * move)) AS realized_volatility,
       max(abs(move)) AS largest_move
FROM (
    SELECT ticker, date::DATE AS trade_day,
           ln(close / lag(close) OVER (PARTITION BY ticker, date::DATE ORDER BY date)) AS move
    FROM intraday
)
GROUP BY ALL
