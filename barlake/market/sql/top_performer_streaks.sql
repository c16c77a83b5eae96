WITH tops AS (
    SELECT *, strptime(year_month, '%Y-%m')
              - to_months(row_number() OVER (PARTITION BY ticker ORDER BY year_month)) AS streak
    FROM ranked
    WHERE place <= 3
)
SELECT ticker, count(*) AS months_in_top, count(*) FILTER (place = 1) AS months_first,
       max(length) AS longest_streak, first(year_month ORDER BY length DESC, year_month)
           AS streak_start
FROM (SELECT *, count(*) OVER (PARTITION BY ticker, streak) AS length FROM tops)
GROUP BY ticker
