-- Headline figures of the window.
SELECT (SELECT prediction FROM window_rows ORDER BY sent_at DESC NULLS FIRST, path DESC, line_no DESC LIMIT 1) AS last_prediction,
       (SELECT classe_real FROM window_rows ORDER BY sent_at DESC NULLS FIRST, path DESC, line_no DESC LIMIT 1) AS last_actual,
       CAST(count(*) AS BIGINT) AS events,
       CASE WHEN count(classe_real) > 0
            THEN sum(CASE WHEN prediction = classe_real THEN 1 ELSE 0 END) / CAST(count(classe_real) AS DOUBLE) END AS accuracy,
       CASE WHEN count(classe_real) = 0 THEN 'N/A'
            ELSE printf('%.1f%%', round_even(100.0 * sum(CASE WHEN prediction = classe_real THEN 1 ELSE 0 END) / CAST(count(classe_real) AS DOUBLE), 1)) END AS accuracy_text
FROM window_rows
