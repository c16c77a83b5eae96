WITH pairs AS (
    SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS date_before,
           date AS date_after, daily_return AS gap_return
    FROM daily
)
SELECT ticker, date_before, date_after,
       len(list_filter(range(date_before + INTERVAL 1 DAY, date_after, INTERVAL 1 DAY),
                       lambda d: isodow(d) <= 5))::INT AS missing_weekdays,
       (SELECT count(DISTINCT date) FROM bronze_daily b
        WHERE b.ticker = pairs.ticker AND date > date_before AND date < date_after)
           AS rejected_days,
       gap_return
FROM pairs
WHERE missing_weekdays > 0
