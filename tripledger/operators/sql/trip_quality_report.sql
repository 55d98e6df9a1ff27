WITH d AS (SELECT year, month, member_casual, date_diff('microsecond', started_at, ended_at) AS us FROM trips)
SELECT year, month, count(*) AS n_rows,
       count(*) FILTER (WHERE us < 0) AS n_negative,
       count(*) FILTER (WHERE us >= 0 AND us < 60000000) AS n_under_60,
       count(*) FILTER (WHERE us > 3600000000) AS n_over_3600,
       count(*) FILTER (WHERE member_casual IS NULL) AS n_null_rider
FROM d
GROUP BY year, month
