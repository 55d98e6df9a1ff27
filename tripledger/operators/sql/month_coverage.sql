WITH c AS (SELECT year, month, count(*) AS n FROM trips GROUP BY year, month),
b AS (SELECT min(make_date(year, month, 1)) AS lo, max(make_date(year, month, 1)) AS hi FROM c),
cal AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM b, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH) AS g(d)
)
SELECT cal.year, cal.month, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows, coalesce(c.n, 0) > 0 AS present
FROM cal LEFT JOIN c ON cal.year = c.year AND cal.month = c.month
