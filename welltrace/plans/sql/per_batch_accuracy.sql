-- Events, labelled, correct and accuracy per batch with log rows.
SELECT batch_id, CAST(count(*) AS BIGINT) AS events, CAST(count(classe_real) AS BIGINT) AS labelled,
       CAST(sum(CASE WHEN prediction = classe_real THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       CASE WHEN count(classe_real) > 0
            THEN sum(CASE WHEN prediction = classe_real THEN 1 ELSE 0 END) / CAST(count(classe_real) AS DOUBLE) END AS accuracy
FROM log_rows GROUP BY batch_id
