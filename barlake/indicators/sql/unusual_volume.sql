SELECT ticker, date, volume, total / 30 AS baseline_volume, volume / (total / 30) AS volume_ratio,
       daily_return
FROM (
    SELECT *, sum(volume) OVER (PARTITION BY ticker ORDER BY date
                                ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS total
    FROM daily
)
WHERE bar_no > 30 AND total > 0 AND volume::HUGEINT * 30 > 3 * total
