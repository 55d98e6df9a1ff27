SELECT ride_id, started_at, ended_at,
       CAST(date_diff('microsecond', started_at, ended_at) AS DOUBLE) / 1000000.0 AS duration_sec,
       CAST(date_diff('microsecond', started_at, ended_at) AS DOUBLE) / 1000000.0 / 60.0 AS duration_min
FROM trips
