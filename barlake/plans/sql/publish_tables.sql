SELECT table_name, count(*) AS row_count
FROM (
    SELECT 'enriched_prices' AS table_name FROM daily WHERE listed
    UNION ALL
    SELECT 'monthly_summary' FROM months
    UNION ALL
    SELECT 'top_performers' FROM ranked WHERE place <= 3
)
GROUP BY table_name
