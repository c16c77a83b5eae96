WITH remaining AS (
    SELECT *
    FROM copies
    ANTI JOIN (FROM bronze_daily WHERE close <= 0) USING (ticker, snapshot)
    WHERE source = 'daily' AND listed AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY snapshot, row_pos) = 1
), repaired AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous_close
    FROM remaining
    WHERE usable
)
SELECT ticker, date,
       CASE WHEN new.close IS NULL THEN 'deleted'
            WHEN old.close IS NULL THEN 'inserted'
            WHEN old.snapshot <> new.snapshot THEN 'replaced'
            WHEN old.previous_close IS DISTINCT FROM new.previous_close THEN 'return_repaired'
       END AS change,
       old.close AS old_close, new.close AS new_close,
       new.close / new.previous_close - 1 AS new_return
FROM (FROM daily WHERE listed) old FULL JOIN repaired new USING (ticker, date)
WHERE change IS NOT NULL
