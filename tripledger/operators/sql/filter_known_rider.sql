SELECT * FROM trips WHERE member_casual IS NOT NULL
