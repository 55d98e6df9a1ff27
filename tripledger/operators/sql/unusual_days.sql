WITH days AS (
  SELECT day, (SELECT count(*) FROM trips WHERE CAST(started_at AS DATE) = day) AS n_trips
  FROM (SELECT DISTINCT CAST(unnest(generate_series(make_date(year, month, 1), last_day(make_date(year, month, 1)), INTERVAL 1 DAY)) AS DATE) AS day
        FROM (SELECT DISTINCT year, month FROM trips))
), compared AS (
  SELECT d.day, d.n_trips, median(o.n_trips) AS expected
  FROM days d JOIN days o ON abs(o.day - d.day) IN (7, 14, 21, 28)
  GROUP BY d.day, d.n_trips
)
SELECT day, n_trips, expected, CASE WHEN expected > 0 THEN n_trips / expected - 1 END AS change
FROM compared
WHERE n_trips < expected / 2 OR n_trips > expected * 2
