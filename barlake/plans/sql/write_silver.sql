SELECT ticker, date, open, high, low, close, volume, ingested_at,
       close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS daily_return
FROM daily
WHERE listed OR snapshot < (SELECT max(snapshot) FROM bronze_daily)
