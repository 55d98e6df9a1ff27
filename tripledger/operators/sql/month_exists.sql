SELECT CAST(1 AS INTEGER) AS "exists" FROM trips WHERE year = 2024 AND month = 6 LIMIT 1
