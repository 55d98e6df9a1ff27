WITH c AS (
  SELECT year,
         regexp_replace(lower(member_casual), '^[\s\x{0b}\pZ\x{85}]+|[\s\x{0b}\pZ\x{85}]+$', '', 'g') AS member_casual,
         count(*) AS total_trips
  FROM trips
  WHERE member_casual IS NOT NULL
  GROUP BY 1, 2
)
SELECT year, member_casual, total_trips,
       CAST(total_trips AS DOUBLE) / CAST(sum(total_trips) OVER (PARTITION BY year) AS DOUBLE) AS share
FROM c
