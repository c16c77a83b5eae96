WITH paused AS (
    SELECT *,
           date > lag(date) OVER (PARTITION BY ticker ORDER BY date) + INTERVAL 30 MINUTE AS opens
    FROM intraday
)
SELECT ticker, min(date) AS session_start, max(date) AS session_end, count(*) AS bar_count,
       sum(volume)::BIGINT AS volume, arg_min(open, date) AS open, arg_max(close, date) AS close
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY date) AS n FROM paused)
GROUP BY ticker, n
