WITH percents AS (
    SELECT ticker, daily_return * 100 AS x FROM daily WHERE listed AND daily_return IS NOT NULL
), ranges AS (
    SELECT ticker, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS margin,
           min(x) - margin AS lo, max(x) + margin AS hi
    FROM percents
    GROUP BY ticker
), bins AS (
    SELECT ticker, bin::INT AS bin, lo + bin * ((hi - lo) / 40) AS lower_edge,
           CASE WHEN bin = 39 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 40) END AS upper_edge
    FROM (SELECT *, unnest(range(40)) AS bin FROM ranges)
)
SELECT b.ticker, bin, lower_edge, upper_edge, count(x) AS bar_count
FROM bins b
LEFT JOIN percents p ON p.ticker = b.ticker AND x >= lower_edge AND (x < upper_edge OR bin = 39)
GROUP BY ALL
