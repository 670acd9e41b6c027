-- Predicted-class counts over the 50 highest batch ids.
SELECT prediction, CAST(count(*) AS BIGINT) AS n FROM batch_rows GROUP BY prediction
