WITH riders AS (
  SELECT year, month,
         regexp_replace(lower(member_casual), '^[\s\x{0b}\pZ\x{85}]+|[\s\x{0b}\pZ\x{85}]+$', '', 'g') AS member_casual,
         count(*) AS total_trips
  FROM trips
  WHERE member_casual IS NOT NULL
  GROUP BY 1, 2, 3
),
months AS (SELECT DISTINCT year, month FROM trips),
past AS (
  SELECT r.year, r.month, r.member_casual, r.total_trips,
         CASE WHEN EXISTS (SELECT 1 FROM months m WHERE m.year = r.year - 1 AND m.month = r.month)
              THEN coalesce((SELECT sum(p.total_trips) FROM riders p
                             WHERE p.member_casual = r.member_casual AND p.year = r.year - 1 AND p.month = r.month), 0)
         END AS last_year_trips,
         (SELECT count(*) FROM months m
          WHERE m.month BETWEEN 1 AND 12 AND m.year * 12 + m.month BETWEEN r.year * 12 + r.month - 11 AND r.year * 12 + r.month) AS n_months,
         (SELECT sum(p.total_trips) FROM riders p
          WHERE p.member_casual = r.member_casual AND p.month BETWEEN 1 AND 12
            AND p.year * 12 + p.month BETWEEN r.year * 12 + r.month - 11 AND r.year * 12 + r.month) AS year_sum
  FROM riders r
)
SELECT year, month, member_casual, total_trips, CAST(last_year_trips AS BIGINT) AS last_year_trips,
       CASE WHEN last_year_trips > 0 THEN total_trips / last_year_trips - 1 END AS change,
       CASE WHEN n_months = 12 AND month BETWEEN 1 AND 12 THEN CAST(year_sum AS BIGINT) END AS year_trips
FROM past
