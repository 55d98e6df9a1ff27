SELECT make_date(year, month, 1) AS month_start, count(*) AS total_trips, count(*) // 1000 AS thousands
FROM trips
GROUP BY year, month
