-- Window rows per predicted class.
SELECT prediction, CAST(count(*) AS BIGINT) AS n FROM window_rows GROUP BY prediction
