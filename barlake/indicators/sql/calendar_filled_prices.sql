WITH days AS (
    SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day
    FROM daily
    GROUP BY ticker
)
SELECT days.ticker, day::DATE AS price_day, close,
       CASE WHEN day = date THEN volume ELSE 0 END AS volume,
       date_diff('day', date, day)::INT AS age_days
FROM days ASOF JOIN daily ON daily.ticker = days.ticker AND day >= date
