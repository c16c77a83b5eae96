WITH busiest AS (
    SELECT ticker FROM intraday GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1
)
SELECT o.ticker, o.date, o.close, b.date AS benchmark_date, b.close AS benchmark_close,
       o.close / b.close AS relative_price
FROM (FROM intraday ANTI JOIN busiest USING (ticker)) o
ASOF LEFT JOIN (FROM intraday SEMI JOIN busiest USING (ticker)) b ON o.date >= b.date
