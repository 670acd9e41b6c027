-- Every log file with its batch, write time, usability and log-row count.
SELECT f.path, f.batch_id, CAST(f.modificationTime AS TIMESTAMP) AS modificationTime, f.usable,
       CAST(coalesce(r.rows, 0) AS BIGINT) AS rows
FROM laid_out f
LEFT JOIN (SELECT path, count(*) AS rows FROM log_rows GROUP BY path) r USING (path)
