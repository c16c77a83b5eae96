SELECT ticker, date_trunc('hour', date) AS hour_start,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM intraday
GROUP BY ALL
