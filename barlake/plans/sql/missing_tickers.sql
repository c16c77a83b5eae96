WITH entries AS (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL)
SELECT ticker, 'provider' AS layer FROM entries ANTI JOIN answers USING (ticker)
UNION ALL
SELECT ticker, 'bronze' FROM entries ANTI JOIN bronze_daily USING (ticker)
UNION ALL
SELECT ticker, 'silver' FROM entries ANTI JOIN daily USING (ticker)
