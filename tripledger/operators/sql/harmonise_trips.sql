WITH stored AS (SELECT DISTINCT year, month FROM trips)
SELECT DISTINCT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id,
       start_lat, start_lng, end_lat, end_lng,
       regexp_replace(lower(member_casual), '^[\s\x{0b}\pZ\x{85}]+|[\s\x{0b}\pZ\x{85}]+$', '', 'g') AS member_casual,
       coalesce(s.year, t.year) AS year, coalesce(s.month, t.month) AS month
FROM trips t LEFT JOIN stored s ON s.year = year(t.started_at) AND s.month = month(t.started_at)
