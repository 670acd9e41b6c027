-- Events, labelled rows and accuracy over the whole log.
SELECT CAST(count(*) AS BIGINT) AS events, CAST(count(classe_real) AS BIGINT) AS labelled,
       CASE WHEN count(classe_real) > 0
            THEN sum(CASE WHEN prediction = classe_real THEN 1 ELSE 0 END) / CAST(count(classe_real) AS DOUBLE) END AS accuracy
FROM log_rows
