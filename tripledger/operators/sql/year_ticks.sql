WITH m AS (SELECT year, month FROM trips GROUP BY year, month),
p AS (SELECT year, month, CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS position FROM m)
SELECT position, lpad(CAST(year AS VARCHAR), 4, '0') AS label FROM p WHERE month = 1
