WITH said AS (
    SELECT ticker, date, snapshot, volume,
           if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
           if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close
    FROM bronze_daily
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date, snapshot ORDER BY row_pos) = 1
), compared AS (
    SELECT *, row_number() OVER bar = 1
              OR open IS DISTINCT FROM lag(open) OVER bar
              OR high IS DISTINCT FROM lag(high) OVER bar
              OR low IS DISTINCT FROM lag(low) OVER bar
              OR close IS DISTINCT FROM lag(close) OVER bar
              OR volume IS DISTINCT FROM lag(volume) OVER bar AS differs
    FROM said
    WINDOW bar AS (PARTITION BY ticker, date ORDER BY snapshot)
), numbered AS (
    SELECT *,
           sum(differs::INT) OVER (PARTITION BY ticker, date ORDER BY snapshot)::INT AS version_no
    FROM compared
)
SELECT ticker, date, version_no, open, high, low, close, volume, min(snapshot) AS valid_from,
       lead(min(snapshot)) OVER (PARTITION BY ticker, date ORDER BY version_no) AS valid_to,
       count(*) AS copies
FROM numbered
GROUP BY ticker, date, version_no, open, high, low, close, volume
