SELECT ticker, bar_interval, time_bucket(to_minutes(length), date) AS bucket_start,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (
    SELECT *, unnest(['15m', '30m', '60m', '90m', '1d']) AS bar_interval,
           unnest([15, 30, 60, 90, 1440]) AS length
    FROM intraday
)
GROUP BY ALL
