SELECT *,
       CASE WHEN open = 0 THEN 'Infinity'::DOUBLE ELSE (close - open) / open END AS monthly_return
FROM (
    SELECT ticker, year_month, arg_min(open, date) AS open, arg_max(close, date) AS close,
           max(high) AS high, min(low) AS low,
           avg(volume) AS avg_volume, sum(volume)::BIGINT AS total_volume,
           avg(daily_return) AS avg_daily_return, stddev_samp(daily_return) AS volatility,
           count(*) AS trading_days
    FROM refreshed
    WHERE source = 'daily' AND ticker IN (SELECT ticker FROM watchlist)
    GROUP BY ALL
)
