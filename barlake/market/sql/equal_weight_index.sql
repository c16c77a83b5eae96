SELECT *, 100 * product(1 + market_return) OVER (ORDER BY date) AS index_level
FROM (
    SELECT date, count(*) AS members, avg(daily_return) AS market_return FROM ordinary GROUP BY date
)
