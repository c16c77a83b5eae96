SELECT ticker, date, open, high, low, close, volume, ingested_at, daily_return,
       CASE WHEN is_new THEN 'inserted'
            WHEN lag(is_new) OVER (PARTITION BY ticker ORDER BY date) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM (SELECT *, snapshot = (SELECT max(snapshot) FROM bronze_daily) AS is_new FROM daily)
WHERE listed
