WITH summary AS (SELECT * FROM all_months WHERE source = 'intraday' AND listed)
SELECT table_name, count(*) AS row_count
FROM (
    SELECT 'enriched_prices' AS table_name FROM intraday WHERE listed
    UNION ALL
    SELECT 'monthly_summary' FROM summary
    UNION ALL
    SELECT 'top_performers' FROM summary QUALIFY row_number() OVER (PARTITION BY year_month) <= 3
)
GROUP BY table_name
