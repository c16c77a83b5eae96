SELECT source, ticker, count(*) AS raw_rows,
       count(*) FILTER (fate = 'unlisted') AS unlisted_rows,
       count(*) FILTER (fate = 'no_time') AS no_time_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
       count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'silver') AS silver_rows
FROM (
    SELECT source, ticker,
           CASE WHEN NOT listed THEN 'unlisted'
                WHEN date IS NULL THEN 'no_time'
                WHEN copy_no > 1 THEN 'superseded'
                WHEN NOT complete THEN 'incomplete'
                WHEN NOT usable THEN 'invalid'
                ELSE 'silver' END AS fate
    FROM copies
)
GROUP BY source, ticker
