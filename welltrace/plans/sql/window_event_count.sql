-- Window rows, labelled or not.
SELECT CAST(count(*) AS BIGINT) AS events FROM window_rows
