SELECT *,
       CASE WHEN open = 0 THEN 'Infinity'::DOUBLE ELSE (close - open) / open END AS period_return
FROM (
    SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start,
           arg_min(open, date) AS open, arg_max(close, date) AS close,
           max(high) AS high, min(low) AS low,
           avg(volume) AS avg_volume, sum(volume)::BIGINT AS total_volume,
           avg(daily_return) AS avg_daily_return, stddev_samp(daily_return) AS volatility,
           count(*) AS trading_days
    FROM (SELECT *, unnest(['week', 'quarter', 'year']) AS grain FROM daily)
    GROUP BY ALL
)
