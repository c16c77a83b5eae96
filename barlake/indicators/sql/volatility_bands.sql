SELECT ticker, date, close,
       ma_30 + 2 * stddev_samp(close) OVER recent AS upper_band,
       ma_30 - 2 * stddev_samp(close) OVER recent AS lower_band,
       CASE WHEN bar_no > 30 THEN stddev_samp(daily_return) OVER recent END AS rolling_volatility
FROM intraday
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
