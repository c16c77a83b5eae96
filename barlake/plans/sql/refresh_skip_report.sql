SELECT 'ingest' AS stage, ticker, request_id,
       CASE WHEN answered IS NULL THEN 'not_reached'
            WHEN error_text IS NOT NULL THEN 'failed'
            ELSE 'empty' END AS cause,
       error_text
FROM (FROM calls ANTI JOIN answers USING (request_id, ticker))
LEFT JOIN (
    SELECT DISTINCT request_id, ticker, error_text, true AS answered FROM provider_responses
) USING (request_id, ticker)
WHERE bar_interval = '1d'
UNION ALL
SELECT DISTINCT 'bronze_to_silver', ticker, NULL, 'no_bronze', NULL
FROM watchlist
ANTI JOIN bronze_daily USING (ticker)
ANTI JOIN (FROM downloads WHERE bar_interval = '1d') USING (ticker)
WHERE ticker IS NOT NULL
UNION ALL
SELECT DISTINCT 'silver_to_gold', ticker, NULL, 'no_silver', NULL
FROM watchlist ANTI JOIN (FROM refreshed WHERE source = 'daily') USING (ticker)
WHERE ticker IS NOT NULL
