WITH uses AS (
  SELECT start_station_id AS station_id, started_at AS moment, -1 AS change FROM trips WHERE ended_at >= started_at
  UNION ALL
  SELECT end_station_id, ended_at, 1 FROM trips WHERE ended_at >= started_at
),
balances AS (
  SELECT station_id, moment::DATE AS day, change,
         sum(change) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment RANGE UNBOUNDED PRECEDING) AS balance
  FROM uses
  WHERE station_id IS NOT NULL
)
SELECT station_id, day, count(*) FILTER (change < 0) AS n_out, count(*) FILTER (change > 0) AS n_in,
       CAST(greatest(0, -min(balance)) AS BIGINT) AS bikes_needed, CAST(greatest(0, max(balance)) AS BIGINT) AS docks_needed
FROM balances
GROUP BY station_id, day
