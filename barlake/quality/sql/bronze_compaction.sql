SELECT ticker, snapshot, count(*) AS rows_before,
       count(*) FILTER (date IS NOT NULL AND copy_no = 1) AS rows_after
FROM copies
WHERE source = 'intraday'
GROUP BY ticker, snapshot
