WITH uses AS (
  SELECT start_station_id AS station_id, start_station_name AS name, started_at AS moment, start_lat AS lat, start_lng AS lng, 1 AS departs FROM trips
  UNION ALL
  SELECT end_station_id, end_station_name, ended_at, end_lat, end_lng, 0 FROM trips
)
SELECT station_id,
       first(name ORDER BY moment DESC, name) FILTER (name IS NOT NULL) AS name,
       count(DISTINCT name) AS n_names,
       median(lat) FILTER (lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180) AS lat,
       median(lng) FILTER (lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180) AS lng,
       min(moment) AS first_seen, max(moment) AS last_seen,
       count(*) FILTER (departs = 1) AS n_starts, count(*) FILTER (departs = 0) AS n_ends
FROM uses
WHERE station_id IS NOT NULL
GROUP BY station_id
