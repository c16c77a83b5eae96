SELECT DISTINCT ticker, snapshot, row_pos, date,
       CASE WHEN date IS NULL THEN 'no_time'
            WHEN NOT complete THEN 'missing_value'
            WHEN close <= 0 THEN 'bad_close'
            ELSE 'bad_volume' END AS reason,
       date IS NOT NULL AND bool_or(usable) OVER (PARTITION BY ticker, date) AS hides_valid_copy
FROM copies
WHERE source = 'intraday'
QUALIFY date IS NULL OR (copy_no = 1 AND NOT usable)
