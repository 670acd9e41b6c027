-- Labelled rows with all five sensors and the label present and not NaN.
SELECT * FROM (
  SELECT line_no, p_tpt, t_tpt, p_mon_ckp, t_jus_ckp, p_jus_ckgl,
         TRY_CAST(trunc(TRY_CAST(trim(classe) AS DOUBLE)) AS INTEGER) AS label
  FROM training_readings
) r
WHERE p_tpt IS NOT NULL AND NOT isnan(p_tpt) AND t_tpt IS NOT NULL AND NOT isnan(t_tpt) AND p_mon_ckp IS NOT NULL AND NOT isnan(p_mon_ckp) AND t_jus_ckp IS NOT NULL AND NOT isnan(t_jus_ckp) AND p_jus_ckgl IS NOT NULL AND NOT isnan(p_jus_ckgl) AND label IS NOT NULL
