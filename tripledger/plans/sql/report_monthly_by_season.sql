WITH m AS (
  SELECT year, month, count(*) AS total_trips,
         CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
              WHEN month IN (6, 7, 8) THEN 'Summer' WHEN month IN (9, 10, 11) THEN 'Autumn' END AS season
  FROM trips GROUP BY year, month
)
SELECT CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS position,
       printf('%d-%02d', year, month) AS year_month,
       total_trips, season,
       CASE season WHEN 'Winter' THEN '#5DADE2' WHEN 'Spring' THEN '#58D68D'
                   WHEN 'Summer' THEN '#F5B041' WHEN 'Autumn' THEN '#AF7AC5' END AS colour
FROM m
