WITH counted AS (SELECT started_at, ended_at FROM trips WHERE ended_at > started_at),
days AS (
  SELECT unnest(generate_series(min(started_at)::DATE::TIMESTAMP, max(ended_at)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS moment
  FROM counted
),
moments AS (SELECT moment FROM days UNION SELECT started_at FROM counted),
begun AS (SELECT started_at AS moment, sum(count(*)) OVER (ORDER BY started_at) AS n FROM counted GROUP BY started_at),
ended AS (SELECT ended_at AS moment, sum(count(*)) OVER (ORDER BY ended_at) AS n FROM counted GROUP BY ended_at),
under_way AS (
  SELECT m.moment, coalesce(b.n, 0) - coalesce(o.n, 0) AS trips
  FROM moments m ASOF LEFT JOIN begun b ON m.moment >= b.moment ASOF LEFT JOIN ended o ON m.moment >= o.moment
)
SELECT moment::DATE AS day, CAST(max(trips) AS BIGINT) AS peak_trips, first(moment ORDER BY trips DESC, moment) AS peak_at
FROM under_way
GROUP BY 1
