SELECT *, sum(advancing - declining) OVER (ORDER BY date)::BIGINT AS advance_decline_line
FROM (
    SELECT date, count(*) AS tickers, count(*) FILTER (close > previous_close) AS advancing,
           count(*) FILTER (close < previous_close) AS declining,
           count(*) FILTER (close = previous_close) AS unchanged,
           count(*) FILTER (close > (1 + 1e-9) * ma_30) AS above_ma_30
    FROM daily
    GROUP BY date
)
