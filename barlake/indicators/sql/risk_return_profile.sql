SELECT * EXCLUDE (tail), tail[-1] AS value_at_risk, list_avg(tail) AS expected_shortfall
FROM (
    SELECT ticker, count(*) AS return_count, avg(daily_return) * 252 AS annual_return,
           stddev_samp(daily_return) * sqrt(252) AS annual_volatility,
           CASE WHEN annual_volatility >= 1e-9 THEN annual_return / annual_volatility END
               AS sharpe_ratio,
           list_sort(list(daily_return))[:(return_count + 19) // 20] AS tail
    FROM daily
    WHERE bar_no > 1
    GROUP BY ticker
    HAVING count(*) >= 2
)
