SELECT ticker, coalesce(bars, 0) AS bar_count, first_date, last_date,
       date_diff('day', last_date, max(last_date) OVER ())::INT AS days_behind,
       coalesce(snapshots, 0) AS snapshot_count, last_snapshot
FROM (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL)
LEFT JOIN (
    SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
    FROM daily GROUP BY ticker
) USING (ticker)
LEFT JOIN (
    SELECT ticker, count(DISTINCT snapshot) AS snapshots, max(snapshot) AS last_snapshot
    FROM bronze_daily GROUP BY ticker
) USING (ticker)
