SELECT ticker, date, sum(volume) OVER so_far::BIGINT AS day_volume,
       sum(volume * (high + low + close) / 3) OVER so_far / nullif(day_volume, 0) AS vwap
FROM intraday
WINDOW so_far AS (PARTITION BY ticker, date::DATE ORDER BY date)
