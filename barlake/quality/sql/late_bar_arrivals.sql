WITH timed AS (
    SELECT * FROM raw WHERE source = 'intraday' AND date IS NOT NULL
)
SELECT ticker, date, first_snapshot, min(snapshot) AS overtaken_in,
       date_diff('day', strptime(overtaken_in, '%Y%m%d'), strptime(first_snapshot, '%Y%m%d'))::INT
           AS days_late
FROM (SELECT ticker, date, min(snapshot) AS first_snapshot FROM timed GROUP BY ALL)
JOIN (SELECT ticker, snapshot, max(date) AS newest FROM timed GROUP BY ALL) USING (ticker)
WHERE snapshot < first_snapshot AND newest > date
GROUP BY ticker, date, first_snapshot
