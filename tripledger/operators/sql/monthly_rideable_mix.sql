SELECT year, month, rideable_type, count(*) AS total_trips
FROM trips
GROUP BY year, month, rideable_type
