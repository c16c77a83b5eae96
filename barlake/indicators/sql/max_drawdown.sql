WITH falls AS (
    SELECT ticker, date, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
           close / peak - 1 AS depth
    FROM intraday
), worst AS (
    SELECT ticker, depth, peak, CASE WHEN depth < 0 THEN date END AS trough
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY depth, date) = 1
)
SELECT ticker, depth AS max_drawdown,
       max(date) FILTER (date < trough AND close = peak) AS peak_date, trough AS trough_date,
       min(date) FILTER (date > trough AND close >= peak) AS recovery_date
FROM worst JOIN intraday USING (ticker)
GROUP BY ticker, depth, trough
