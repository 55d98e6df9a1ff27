SELECT year, month,
       CAST(sum(date_diff('microsecond', started_at, ended_at)) AS DOUBLE) / 1000000 / count(*) AS avg_duration_sec
FROM trips
WHERE date_diff('microsecond', started_at, ended_at) BETWEEN 60000000 AND 3600000000
GROUP BY year, month
