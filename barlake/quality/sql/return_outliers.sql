SELECT ticker, date, daily_return AS bar_return,
       distance / nullif(median(abs(distance)) OVER (PARTITION BY ticker), 0) AS score
FROM (
    SELECT *, daily_return - median(daily_return) OVER (PARTITION BY ticker) AS distance
    FROM intraday
)
QUALIFY abs(score) > 10
