WITH spans AS (
    SELECT ticker, min(date) AS first_date, max(date) AS as_of, arg_max(close, date) AS last_close
    FROM daily
    GROUP BY ticker
), cutoffs AS (
    SELECT *,
           unnest(['1d', '5d', '1mo', '3mo', '6mo', '1y', '2y', '5y', '10y', 'ytd', 'max'])
               AS lookback,
           unnest([as_of - to_days(1), as_of - to_days(5), as_of - to_months(1),
                   as_of - to_months(3), as_of - to_months(6), as_of - to_years(1),
                   as_of - to_years(2), as_of - to_years(5), as_of - to_years(10),
                   date_trunc('year', as_of) - to_days(1), first_date]) AS cutoff
    FROM spans
)
SELECT c.ticker, lookback, as_of, date AS base_date, last_close / close - 1 AS period_return
FROM cutoffs c ASOF LEFT JOIN daily d ON d.ticker = c.ticker AND cutoff >= date
