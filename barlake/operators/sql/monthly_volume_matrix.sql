WITH recent AS (
    SELECT * FROM months QUALIFY dense_rank() OVER (ORDER BY year_month DESC) <= 6
)
SELECT year_month, ticker, avg_volume / 1e6 AS avg_volume_millions
FROM (SELECT * FROM (SELECT DISTINCT year_month FROM recent), (SELECT DISTINCT ticker FROM recent))
LEFT JOIN recent USING (year_month, ticker)
