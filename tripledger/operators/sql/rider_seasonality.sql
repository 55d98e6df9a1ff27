WITH c AS (
  SELECT regexp_replace(lower(member_casual), '^[\s\x{0b}\pZ\x{85}]+|[\s\x{0b}\pZ\x{85}]+$', '', 'g') AS member_casual,
         CASE WHEN month IN (12, 1, 2) THEN 'Winter'
              WHEN month IN (3, 4, 5) THEN 'Spring'
              WHEN month IN (6, 7, 8) THEN 'Summer'
              WHEN month IN (9, 10, 11) THEN 'Autumn' END AS season,
         count(*) AS total_trips
  FROM trips
  WHERE member_casual IS NOT NULL
  GROUP BY 1, 2
)
SELECT member_casual, season, total_trips,
       CAST(total_trips AS DOUBLE) / CAST(sum(total_trips) OVER (PARTITION BY member_casual) AS DOUBLE) AS share
FROM c
