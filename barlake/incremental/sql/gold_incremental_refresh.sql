SELECT * EXCLUDE (source, listed)
FROM all_months
JOIN (
    SELECT ticker, year_month,
           count(*) FILTER (snapshot = (SELECT max(snapshot) FROM bronze_intraday)) AS new_bars
    FROM intraday
    GROUP BY ticker, year_month
) USING (ticker, year_month)
WHERE source = 'intraday' AND listed
