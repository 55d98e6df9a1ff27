SELECT path, regexp_extract(path, '[^/]*$') AS archive_name, modification_time, length
FROM trip_archives
WHERE suffix(path, '.zip')
