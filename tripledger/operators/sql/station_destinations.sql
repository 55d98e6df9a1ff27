SELECT start_station_id, end_station_id, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY start_station_id) AS share,
       CAST(row_number() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, end_station_id) AS INTEGER) AS position
FROM trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
