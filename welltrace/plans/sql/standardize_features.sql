-- Every clean row's z-scores with the keyed training rows' statistics (0 for a constant sensor).
WITH clean AS (
  SELECT *, CAST(CAST(('0x' || substr(md5('42:' || CAST(line_no AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER) < 80 AS is_train FROM (
    SELECT line_no, p_tpt, t_tpt, p_mon_ckp, t_jus_ckp, p_jus_ckgl, TRY_CAST(trunc(TRY_CAST(trim(classe) AS DOUBLE)) AS INTEGER) AS label
    FROM training_readings) r
  WHERE p_tpt IS NOT NULL AND NOT isnan(p_tpt) AND t_tpt IS NOT NULL AND NOT isnan(t_tpt) AND p_mon_ckp IS NOT NULL AND NOT isnan(p_mon_ckp) AND t_jus_ckp IS NOT NULL AND NOT isnan(t_jus_ckp) AND p_jus_ckgl IS NOT NULL AND NOT isnan(p_jus_ckgl) AND label IS NOT NULL
),
s AS (
  SELECT avg(p_tpt) m1, stddev_samp(p_tpt) s1, avg(t_tpt) m2, stddev_samp(t_tpt) s2,
         avg(p_mon_ckp) m3, stddev_samp(p_mon_ckp) s3, avg(t_jus_ckp) m4, stddev_samp(t_jus_ckp) s4,
         avg(p_jus_ckgl) m5, stddev_samp(p_jus_ckgl) s5
  FROM clean WHERE is_train
)
SELECT line_no, is_train, [
  CASE WHEN s1 = 0 THEN 0.0 ELSE (p_tpt - m1) / s1 END,
  CASE WHEN s2 = 0 THEN 0.0 ELSE (t_tpt - m2) / s2 END,
  CASE WHEN s3 = 0 THEN 0.0 ELSE (p_mon_ckp - m3) / s3 END,
  CASE WHEN s4 = 0 THEN 0.0 ELSE (t_jus_ckp - m4) / s4 END,
  CASE WHEN s5 = 0 THEN 0.0 ELSE (p_jus_ckgl - m5) / s5 END] AS scaled
FROM clean, s
