SELECT * FROM trips
WHERE date_diff('microsecond', started_at, ended_at) BETWEEN 60000000 AND 3600000000
