SELECT year, month, count(*) AS total_trips,
       CASE WHEN month IN (12, 1, 2) THEN 'Winter'
            WHEN month IN (3, 4, 5) THEN 'Spring'
            WHEN month IN (6, 7, 8) THEN 'Summer'
            WHEN month IN (9, 10, 11) THEN 'Autumn' END AS season
FROM trips
GROUP BY year, month
