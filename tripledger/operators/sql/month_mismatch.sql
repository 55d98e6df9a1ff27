SELECT year, month, count(*) AS n_rows,
       count(*) FILTER (WHERE year(started_at) <> year OR month(started_at) <> month) AS n_other
FROM trips
GROUP BY year, month
