SELECT ticker, min(date) AS start_date, max(date) AS end_date, close,
       count(*) AS bar_count, sum(volume)::BIGINT AS total_volume
FROM (
    SELECT *, bar_no - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM intraday
)
GROUP BY ticker, close, run
HAVING count(*) >= 5
