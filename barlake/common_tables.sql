-- The tables that several definitions share: bars, months, downloads, snapshots and correlations.
-- NaN is found with isfinite, because DuckDB answers isnan from Parquet statistics that omit it.
WITH raw AS NOT MATERIALIZED (
    SELECT 'daily' AS source, ticker, date, open, high, low, close, volume,
           ingested_at, snapshot, row_pos
    FROM bronze_daily
    UNION ALL
    SELECT 'intraday', ticker, make_timestamp(epoch_us(datetime)), open, high, low, close, volume,
           ingested_at, snapshot, row_pos
    FROM bronze_intraday
), copies AS NOT MATERIALIZED (
    SELECT *,
           EXISTS (SELECT 1 FROM watchlist w WHERE w.ticker = raw.ticker) AS listed,
           coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close), false)
               AND volume IS NOT NULL AS complete,
           complete AND close > 0 AND volume >= 0 AS usable,
           row_number() OVER (PARTITION BY source, ticker, date ORDER BY snapshot, row_pos)
               AS copy_no
    FROM raw
), clean AS NOT MATERIALIZED (
    SELECT *,
           row_number() OVER series AS bar_no,
           lag(close) OVER series AS previous_close,
           close / lag(close) OVER series - 1 AS daily_return,
           CASE WHEN row_number() OVER series >= 7
                THEN avg(close) OVER (series ROWS 6 PRECEDING) END AS ma_7,
           CASE WHEN row_number() OVER series >= 30
                THEN avg(close) OVER (series ROWS 29 PRECEDING) END AS ma_30,
           CASE WHEN row_number() OVER series >= 90
                THEN avg(close) OVER (series ROWS 89 PRECEDING) END AS ma_90,
           strftime(date, '%Y-%m') AS year_month
    FROM copies
    WHERE date IS NOT NULL AND copy_no = 1 AND usable
    WINDOW series AS (PARTITION BY source, ticker ORDER BY date)
), daily AS (
    SELECT * FROM clean WHERE source = 'daily'
), intraday AS (
    SELECT * FROM clean WHERE source = 'intraday'
), ordinary AS (
    SELECT ticker, date, daily_return FROM daily WHERE daily_return BETWEEN -0.25 AND 0.25
), all_months AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN open = 0 THEN 'Infinity'::DOUBLE ELSE (close - open) / open END
               AS monthly_return
    FROM (
        SELECT source, listed, ticker, year_month,
               arg_min(open, date) AS open, arg_max(close, date) AS close,
               max(high) AS high, min(low) AS low,
               avg(volume) AS avg_volume, sum(volume)::BIGINT AS total_volume,
               avg(daily_return) AS avg_daily_return, stddev_samp(daily_return) AS volatility,
               count(*) AS trading_days
        FROM clean
        GROUP BY ALL
    )
), months AS (
    SELECT * EXCLUDE (source, listed) FROM all_months WHERE source = 'daily' AND listed
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY year_month ORDER BY monthly_return DESC, ticker) AS place
    FROM months
), calls AS (
    SELECT DISTINCT *
    FROM (SELECT request_id, run_at, bar_interval, unnest(tickers) AS ticker FROM fetch_requests)
    WHERE ticker IS NOT NULL
), answers AS (
    SELECT DISTINCT ON (request_id, ticker) *,
           list_transform(header, lambda label: replace(lower(label.field), ' ', '_')) AS names
    FROM provider_responses
    WHERE error_text IS NULL AND len(bars) > 0
), answer_bars AS (
    SELECT request_id, ticker, row_pos,
           make_timestamp(epoch_us(try_cast(
               CASE WHEN length(bar.bar_time) = 10 THEN bar.bar_time || ' 00:00:00Z'
                    WHEN regexp_matches(bar.bar_time[11:], '[Z+-]') THEN bar.bar_time
                    ELSE bar.bar_time || 'Z' END
               AS TIMESTAMPTZ))) AS date,
           nullif(bar.cells[list_position(names, 'open')], 'NaN') AS open,
           nullif(bar.cells[list_position(names, 'high')], 'NaN') AS high,
           nullif(bar.cells[list_position(names, 'low')], 'NaN') AS low,
           nullif(bar.cells[list_position(names, 'close')], 'NaN') AS close,
           trunc(nullif(bar.cells[list_position(names, 'volume')], 'NaN'))::BIGINT AS volume,
           nullif(bar.cells[list_position(names, 'adj_close')], 'NaN') AS adj_close,
           nullif(bar.cells[list_position(names, 'dividends')], 'NaN') AS dividends,
           nullif(bar.cells[list_position(names, 'stock_splits')], 'NaN') AS stock_splits
    FROM (
        SELECT request_id, ticker, names, unnest(bars) AS bar, unnest(range(len(bars))) AS row_pos
        FROM answers
    )
), downloads AS (
    SELECT request_id, ticker, bar_interval, make_timestamp(epoch_us(run_at)) AS run_time,
           replace(strftime(run_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ingested_at,
           strftime(run_time, '%Y%m%d') AS snapshot
    FROM calls SEMI JOIN answers USING (request_id, ticker)
), downloaded_bars AS (
    SELECT *
    FROM (
        SELECT * FROM downloads
        QUALIFY row_number() OVER (
            PARTITION BY bar_interval, ticker, snapshot ORDER BY run_time DESC, request_id DESC) = 1
    ) JOIN answer_bars USING (request_id, ticker)
), refreshed AS (
    SELECT *, close / lag(close) OVER (PARTITION BY source, ticker ORDER BY date) - 1
                  AS daily_return,
           strftime(date, '%Y-%m') AS year_month
    FROM (
        WITH fresh AS (
            SELECT CASE bar_interval WHEN '1d' THEN 'daily' WHEN '5m' THEN 'intraday' END AS source,
                   ticker, date, open, high, low, close, volume, ingested_at, snapshot, row_pos
            FROM downloaded_bars
        )
        SELECT *
        FROM (FROM raw ANTI JOIN fresh USING (source, ticker, snapshot) UNION ALL FROM fresh)
        QUALIFY row_number() OVER (PARTITION BY source, ticker, date ORDER BY snapshot, row_pos) = 1
    )
    WHERE date IS NOT NULL AND close > 0 AND volume >= 0
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
), snapshot_closes AS (
    SELECT ticker, snapshot, date, close
    FROM (
        SELECT * FROM bronze_daily
        QUALIFY row_number() OVER (PARTITION BY ticker, snapshot, date ORDER BY row_pos) = 1
    )
    WHERE date IS NOT NULL AND close > 0 AND isfinite(close)
), snapshot_pairs AS (
    SELECT *, lag(snapshot) OVER (PARTITION BY ticker ORDER BY snapshot) AS previous_snapshot
    FROM (SELECT DISTINCT ticker, snapshot FROM bronze_daily)
    QUALIFY previous_snapshot IS NOT NULL
), correlations AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS shared_days,
           corr(a.daily_return, b.daily_return) AS correlation
    FROM ordinary a JOIN ordinary b ON a.date = b.date AND a.ticker <> b.ticker
    GROUP BY ALL
    HAVING count(*) >= 60
       AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)
