-- Every labelled row: sensors as they are, class text trimmed, read as a number, truncated.
SELECT line_no, p_tpt, t_tpt, p_mon_ckp, t_jus_ckp, p_jus_ckgl,
       TRY_CAST(trunc(TRY_CAST(trim(classe) AS DOUBLE)) AS INTEGER) AS label
FROM training_readings
