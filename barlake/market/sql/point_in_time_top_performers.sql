WITH known AS (
    SELECT year_month, ticker, arg_min(open, date) AS first_open,
           CASE WHEN first_open = 0 THEN 'Infinity'::DOUBLE
                ELSE (arg_max(close, date) - first_open) / first_open END AS return_then
    FROM daily
    WHERE listed AND snapshot[:6] <= strftime(date, '%Y%m')
    GROUP BY year_month, ticker
)
SELECT year_month, ticker,
       row_number() OVER (PARTITION BY year_month ORDER BY return_then DESC, ticker) AS rank_then,
       return_then, place AS rank_final, monthly_return AS return_final
FROM known JOIN ranked USING (year_month, ticker)
QUALIFY rank_then <= 3
