-- The fold's state is the current extreme, with the direction and the swings found so far.
WITH series AS (
    SELECT ticker, list({
               'date': date, 'close': close, 'rising': true,
               'found': []::STRUCT(date TIMESTAMP, kind TEXT, close DOUBLE,
                                   confirmed_date TIMESTAMP)[]
           } ORDER BY date) AS bars
    FROM daily
    GROUP BY ticker
), folded AS (
    SELECT ticker, list_reduce(bars, lambda best, bar: CASE
               WHEN if(best.rising, bar.close > best.close, bar.close < best.close)
               THEN {'date': bar.date, 'close': bar.close, 'rising': best.rising,
                     'found': best.found}
               WHEN if(best.rising, bar.close <= 0.9 * best.close, bar.close >= 1.1 * best.close)
               THEN {'date': bar.date, 'close': bar.close, 'rising': NOT best.rising,
                     'found': list_append(best.found, {
                         'date': best.date, 'kind': if(best.rising, 'peak', 'trough'),
                         'close': best.close, 'confirmed_date': bar.date})}
               ELSE best END) AS state
    FROM series
)
SELECT ticker, unnest(state.found, recursive := true) FROM folded
