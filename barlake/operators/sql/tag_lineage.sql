SELECT request_id, ticker, bar_interval, ingested_at, snapshot FROM downloads
