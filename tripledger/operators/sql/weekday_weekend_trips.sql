SELECT year, month,
       CASE WHEN isodow(started_at) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(*) AS total_trips
FROM trips
GROUP BY 1, 2, 3
