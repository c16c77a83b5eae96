WITH RECURSIVE reach AS (
    SELECT DISTINCT ticker, ticker AS member FROM daily
    UNION
    SELECT reach.ticker, peer
    FROM reach JOIN correlations c ON c.ticker = member AND correlation >= 0.8
)
SELECT ticker, min(member) AS cluster_ticker, count(*) AS cluster_size FROM reach GROUP BY ticker
