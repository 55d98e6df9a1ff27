SELECT member_casual,
       regexp_replace(lower(member_casual), '^[\s\x{0b}\pZ\x{85}]+|[\s\x{0b}\pZ\x{85}]+$', '', 'g') AS normalised,
       count(*) AS n_rows
FROM trips
GROUP BY member_casual
