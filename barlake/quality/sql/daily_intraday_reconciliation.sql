SELECT i.*, d.close AS daily_close, d.volume AS daily_volume,
       CASE WHEN d.close IS NULL THEN 'no_daily_bar'
            WHEN d.close <> intraday_close THEN 'close_differs'
            WHEN d.volume <> intraday_volume THEN 'volume_differs'
            ELSE 'match' END AS status
FROM (
    SELECT ticker, date::DATE AS trade_day, count(*) AS intraday_bars,
           arg_max(close, date) AS intraday_close, sum(volume)::BIGINT AS intraday_volume
    FROM intraday
    GROUP BY ALL
) i
LEFT JOIN daily d ON d.ticker = i.ticker AND d.date::DATE = i.trade_day
