WITH placed AS (
    SELECT ticker, date, close, epoch_us(date)::HUGEINT AS t,
           (500 * (t - min(t) OVER series) // (max(t) OVER series - min(t) OVER series + 1))::INT
               AS bucket
    FROM intraday
    WINDOW series AS (PARTITION BY ticker)
)
SELECT ticker, date, bucket, close
FROM placed
WINDOW span AS (PARTITION BY ticker, bucket)
QUALIFY 1 IN (row_number() OVER (span ORDER BY date), row_number() OVER (span ORDER BY date DESC),
              row_number() OVER (span ORDER BY close, date),
              row_number() OVER (span ORDER BY close DESC, date))
