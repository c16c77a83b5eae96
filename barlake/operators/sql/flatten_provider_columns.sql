SELECT ticker, date, open, high, low, close, volume, ingested_at, snapshot, request_id, row_pos
FROM downloads JOIN answer_bars USING (request_id, ticker)
