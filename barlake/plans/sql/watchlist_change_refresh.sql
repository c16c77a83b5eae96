WITH stored AS (
    SELECT ticker, listed, count(*) AS silver_rows, max(date) AS last_date,
           count(DISTINCT year_month) AS month_count
    FROM daily
    WHERE listed OR snapshot < (SELECT max(snapshot) FROM bronze_daily)
    GROUP BY ALL
)
SELECT ticker, listed, silver_rows, last_date,
       CASE WHEN in_gold THEN silver_rows ELSE 0 END AS enriched_rows,
       CASE WHEN in_gold THEN month_count ELSE 0 END AS summary_rows
FROM (SELECT *, listed OR NOT bool_or(listed) OVER () AS in_gold FROM stored)
