SELECT bar_interval, ticker, snapshot, request_id,
       count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM downloaded_bars
GROUP BY ALL
