WITH d AS (
  SELECT CASE WHEN month(started_at) IN (12, 1, 2) THEN 'Winter'
              WHEN month(started_at) IN (3, 4, 5) THEN 'Spring'
              WHEN month(started_at) IN (6, 7, 8) THEN 'Summer'
              WHEN month(started_at) IN (9, 10, 11) THEN 'Autumn' END AS season,
         date_diff('microsecond', started_at, ended_at) AS us
  FROM trips
  WHERE date_diff('microsecond', started_at, ended_at) BETWEEN 60000000 AND 3600000000
),
s AS (SELECT season, CAST(sum(us) AS DOUBLE) / 1000000 / count(*) AS avg_duration_sec FROM d GROUP BY season),
axis AS (SELECT * FROM (VALUES (1, 'Spring'), (2, 'Summer'), (3, 'Autumn'), (4, 'Winter')) AS t(position, season))
SELECT CAST(axis.position AS INTEGER) AS position, axis.season, s.avg_duration_sec
FROM axis LEFT JOIN s ON axis.season = s.season
