WITH outcomes AS (
    SELECT DISTINCT c.request_id, c.ticker, bar_interval, run_at,
           CASE WHEN r.ticker IS NULL THEN 'not_reached'
                WHEN error_text IS NOT NULL THEN 'failed'
                WHEN len(bars) > 0 THEN 'fetched'
                ELSE 'empty' END AS outcome,
           CASE WHEN outcome = 'fetched' THEN len(bars) ELSE 0 END AS bar_count
    FROM calls c
    LEFT JOIN provider_responses r ON r.request_id = c.request_id AND r.ticker = c.ticker
)
SELECT request_id, ticker, bar_interval, outcome, bar_count,
       outcome IN ('failed', 'not_reached') AND NOT EXISTS (
           SELECT 1 FROM outcomes later
           WHERE later.ticker = o.ticker AND later.bar_interval = o.bar_interval
             AND later.outcome = 'fetched'
             AND (later.run_at, later.request_id) > (o.run_at, o.request_id)
       ) AS needs_retry
FROM outcomes o
