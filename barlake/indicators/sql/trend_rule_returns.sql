WITH positions AS (
    SELECT *, coalesce(lag(ma_7 > (1 + 1e-9) * ma_30) OVER series, false) AS held,
           coalesce(lag(ma_7 > (1 + 1e-9) * ma_30, 2) OVER series, false) AS held_before
    FROM daily
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, count(*) FILTER (held) AS held_bars,
       count(*) FILTER (held AND NOT held_before) AS entries,
       coalesce(product(close / previous_close) FILTER (held), 1) - 1 AS rule_return,
       arg_max(close, date) / arg_min(close, date) - 1 AS hold_return
FROM positions
GROUP BY ticker
