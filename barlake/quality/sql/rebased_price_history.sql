WITH links AS (
    SELECT p.ticker, p.snapshot, median(new.close / old.close) AS link
    FROM snapshot_pairs p
    JOIN snapshot_closes new ON new.ticker = p.ticker AND new.snapshot = p.snapshot
    JOIN snapshot_closes old
      ON old.ticker = p.ticker AND old.snapshot = p.previous_snapshot AND old.date = new.date
    WHERE old.date < strptime(p.previous_snapshot, '%Y%m%d')
    GROUP BY ALL
), scaled AS (
    SELECT d.ticker, date, close, coalesce(product(link), 1) AS factor
    FROM daily d LEFT JOIN links l ON l.ticker = d.ticker AND l.snapshot > d.snapshot
    GROUP BY ALL
)
SELECT *, close * factor AS rebased_close,
       rebased_close / lag(close * factor) OVER (PARTITION BY ticker ORDER BY date) - 1
           AS rebased_return
FROM scaled
