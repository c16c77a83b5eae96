WITH timed AS (
    SELECT * FROM copies WHERE source = 'intraday' AND date IS NOT NULL
), newest AS (
    SELECT * FROM timed WHERE usable
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY copy_no DESC) = 1
)
SELECT ticker, date, n.open, n.high, n.low, n.close, n.volume, n.snapshot,
       n.close / lag(n.close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS daily_return,
       CASE WHEN NOT f.usable THEN 'recovered'
            WHEN (n.open, n.high, n.low, n.close, n.volume)
              <> (f.open, f.high, f.low, f.close, f.volume) THEN 'corrected'
            ELSE 'same' END AS status
FROM newest n JOIN (SELECT * FROM timed WHERE copy_no = 1) f USING (ticker, date)
