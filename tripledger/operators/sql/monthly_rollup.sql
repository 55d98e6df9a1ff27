SELECT year, month,
       CAST(month(started_at) AS INTEGER) AS start_month,
       regexp_replace(lower(member_casual), '^[\s\x{0b}\pZ\x{85}]+|[\s\x{0b}\pZ\x{85}]+$', '', 'g') AS member_casual,
       count(*) AS total_trips,
       count(*) FILTER (WHERE date_diff('microsecond', started_at, ended_at) BETWEEN 60000000 AND 3600000000) AS plausible_trips,
       CAST(coalesce(sum(date_diff('microsecond', started_at, ended_at))
            FILTER (WHERE date_diff('microsecond', started_at, ended_at) BETWEEN 60000000 AND 3600000000), 0) AS DOUBLE) / 1000000 AS plausible_duration_sec
FROM trips
GROUP BY 1, 2, 3, 4
