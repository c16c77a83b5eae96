SELECT p.ticker, p.snapshot, p.previous_snapshot, count(old.close) AS shared_bars,
       count(*) FILTER (new.close <> old.close) AS changed_bars,
       count(new.close) - count(old.close) AS new_bars,
       median(new.close / old.close) AS price_ratio
FROM snapshot_pairs p
LEFT JOIN snapshot_closes new ON new.ticker = p.ticker AND new.snapshot = p.snapshot
LEFT JOIN snapshot_closes old
       ON old.ticker = p.ticker AND old.snapshot = p.previous_snapshot AND old.date = new.date
GROUP BY p.ticker, p.snapshot, p.previous_snapshot
