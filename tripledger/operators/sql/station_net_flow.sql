WITH sides AS (
  SELECT year, month, start_station_id AS station_id, 1 AS s, 0 AS e FROM trips
  UNION ALL
  SELECT year, month, end_station_id AS station_id, 0 AS s, 1 AS e FROM trips
)
SELECT year, month, station_id,
       CAST(sum(s) AS BIGINT) AS n_starts,
       CAST(sum(e) AS BIGINT) AS n_ends,
       CAST(sum(e) - sum(s) AS BIGINT) AS net_flow
FROM sides
WHERE station_id IS NOT NULL
GROUP BY year, month, station_id
