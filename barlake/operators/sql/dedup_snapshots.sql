SELECT ticker, date, open, high, low, close, volume, ingested_at, snapshot, row_pos
FROM copies
WHERE source = 'daily' AND date IS NOT NULL AND copy_no = 1
