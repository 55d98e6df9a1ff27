WITH d AS (
  SELECT CASE WHEN month(started_at) IN (12, 1, 2) THEN 'Winter'
              WHEN month(started_at) IN (3, 4, 5) THEN 'Spring'
              WHEN month(started_at) IN (6, 7, 8) THEN 'Summer'
              WHEN month(started_at) IN (9, 10, 11) THEN 'Autumn' END AS season,
         date_diff('microsecond', started_at, ended_at) AS us
  FROM trips
  WHERE date_diff('microsecond', started_at, ended_at) BETWEEN 60000000 AND 3600000000
)
SELECT CAST(CASE season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3
                        WHEN 'Autumn' THEN 4 ELSE 0 END AS INTEGER) AS position,
       season,
       CAST(sum(us) AS DOUBLE) / 1000000 / count(*) AS avg_duration_sec
FROM d
GROUP BY season
