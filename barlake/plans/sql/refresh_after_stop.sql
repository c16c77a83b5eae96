SELECT ticker, year_month,
       CASE WHEN open = 0 THEN 'Infinity'::DOUBLE ELSE (close - open) / open END AS monthly_return,
       trading_days
FROM (
    SELECT ticker, year_month, arg_min(open, date) AS open, arg_max(close, date) AS close,
           count(*) AS trading_days
    FROM refreshed
    WHERE source = 'intraday' AND ticker IN (SELECT ticker FROM watchlist)
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY year_month ORDER BY monthly_return DESC, ticker) <= 3
