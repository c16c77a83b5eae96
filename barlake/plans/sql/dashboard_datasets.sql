SELECT ticker, row_number() OVER (ORDER BY ticker) AS legend_position,
       sum(trading_days)::BIGINT AS price_points, price_points - 1 AS histogram_returns,
       count(*) FILTER (age <= 12) AS return_cells, count(*) FILTER (age <= 6) AS volume_cells
FROM (SELECT *, dense_rank() OVER (ORDER BY year_month DESC) AS age FROM months)
GROUP BY ticker
