SELECT *
FROM (
    SELECT ticker, date,
           unnest([
               CASE WHEN open <= 0 OR high <= 0 OR low <= 0 THEN 'nonpositive_price' END,
               CASE WHEN high < low THEN 'high_below_low' END,
               CASE WHEN high >= low AND open NOT BETWEEN low AND high
                    THEN 'open_outside_range' END,
               CASE WHEN high >= low AND close NOT BETWEEN low AND high
                    THEN 'close_outside_range' END
           ]) AS violation,
           open, high, low, close
    FROM intraday
)
WHERE violation IS NOT NULL
