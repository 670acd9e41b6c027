-- Log rows per (batch, true class, predicted class); a null true class is its own group.
SELECT batch_id, classe_real, prediction, CAST(count(*) AS BIGINT) AS n
FROM log_rows GROUP BY batch_id, classe_real, prediction
