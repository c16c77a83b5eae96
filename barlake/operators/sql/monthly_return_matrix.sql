WITH shown AS (
    SELECT list_sort(list(DISTINCT year_month))[-12:] AS names FROM months
), cells AS (
    SELECT ticker, array_to_string(names, ',') AS months,
           list_position(names, year_month) AS n, monthly_return * 100 AS x
    FROM months, shown
)
SELECT ticker, months,
       max(x) FILTER (n = 1) AS m01, max(x) FILTER (n = 2) AS m02, max(x) FILTER (n = 3) AS m03,
       max(x) FILTER (n = 4) AS m04, max(x) FILTER (n = 5) AS m05, max(x) FILTER (n = 6) AS m06,
       max(x) FILTER (n = 7) AS m07, max(x) FILTER (n = 8) AS m08, max(x) FILTER (n = 9) AS m09,
       max(x) FILTER (n = 10) AS m10, max(x) FILTER (n = 11) AS m11, max(x) FILTER (n = 12) AS m12
FROM cells
GROUP BY ticker, months
