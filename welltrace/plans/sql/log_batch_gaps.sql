-- Runs of batch ids missing from the log, with what the scorer reported about them.
WITH ids AS (SELECT DISTINCT batch_id FROM log_files),
gaps AS (SELECT batch_id + 1 AS lo, lead(batch_id) OVER (ORDER BY batch_id) - 1 AS hi FROM ids),
reports AS (SELECT batch_id, max(scored_rows) AS most FROM scorer_progress GROUP BY batch_id)
SELECT lo AS first_batch_id, hi AS last_batch_id, CAST(hi - lo + 1 AS BIGINT) AS batches,
       CAST(count(*) FILTER (most > 0) AS BIGINT) AS lost, CAST(count(*) FILTER (most = 0) AS BIGINT) AS empty,
       CAST(hi - lo + 1 - count(*) FILTER (most >= 0) AS BIGINT) AS unknown
FROM gaps LEFT JOIN reports ON batch_id BETWEEN lo AND hi
WHERE hi >= lo GROUP BY lo, hi
