WITH sides AS (
    SELECT ticker, fast_bars, slow_bars, date,
           CASE WHEN gap > 1e-9 THEN 'up' WHEN gap < -1e-9 THEN 'down' END AS direction, close
    FROM (
        SELECT *, unnest([7, 30]) AS fast_bars, unnest([30, 90]) AS slow_bars,
               unnest([ma_7 / ma_30 - 1, ma_30 / ma_90 - 1]) AS gap
        FROM intraday
    )
)
SELECT * FROM sides
WHERE direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker, fast_bars ORDER BY date)
