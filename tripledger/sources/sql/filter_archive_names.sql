WITH s AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS archive_name
  FROM trip_archives
  WHERE suffix(path, '.zip')
),
n AS (
  SELECT path, archive_name,
         CAST(regexp_extract(archive_name, '^(\d{4})(\d{2})-', 1) AS INTEGER) AS year,
         CAST(regexp_extract(archive_name, '^(\d{4})(\d{2})-', 2) AS INTEGER) AS month
  FROM s
  WHERE regexp_matches(archive_name, '(?i)^\d{6}-ridegrid-tripdata\.zip')
)
SELECT path, archive_name, year, month FROM n WHERE month BETWEEN 1 AND 12
