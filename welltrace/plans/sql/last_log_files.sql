-- The 50 newest log files with usability and rank.
SELECT w.path, w.batch_id, CAST(w.modificationTime AS TIMESTAMP) AS modificationTime, f.usable, w.rank
FROM window_files w JOIN laid_out f USING (path)
