SELECT ticker, count(*) AS return_count,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM (
    SELECT ticker, daily_return AS y, avg(daily_return) OVER (PARTITION BY date) AS x FROM ordinary
)
GROUP BY ticker
HAVING count(*) >= 30
