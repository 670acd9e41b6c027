-- Mean and sample standard deviation of each sensor over the keyed training rows.
WITH train AS (
  SELECT * FROM (
    SELECT line_no, p_tpt, t_tpt, p_mon_ckp, t_jus_ckp, p_jus_ckgl, TRY_CAST(trunc(TRY_CAST(trim(classe) AS DOUBLE)) AS INTEGER) AS label
    FROM training_readings) r
  WHERE p_tpt IS NOT NULL AND NOT isnan(p_tpt) AND t_tpt IS NOT NULL AND NOT isnan(t_tpt) AND p_mon_ckp IS NOT NULL AND NOT isnan(p_mon_ckp) AND t_jus_ckp IS NOT NULL AND NOT isnan(t_jus_ckp) AND p_jus_ckgl IS NOT NULL AND NOT isnan(p_jus_ckgl) AND label IS NOT NULL AND CAST(CAST(('0x' || substr(md5('42:' || CAST(line_no AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER) < 80
)
SELECT 'p_tpt' AS feature, 1 AS position, avg(p_tpt) AS mean, stddev_samp(p_tpt) AS stddev FROM train
UNION ALL SELECT 't_tpt', 2, avg(t_tpt), stddev_samp(t_tpt) FROM train
UNION ALL SELECT 'p_mon_ckp', 3, avg(p_mon_ckp), stddev_samp(p_mon_ckp) FROM train
UNION ALL SELECT 't_jus_ckp', 4, avg(t_jus_ckp), stddev_samp(t_jus_ckp) FROM train
UNION ALL SELECT 'p_jus_ckgl', 5, avg(p_jus_ckgl), stddev_samp(p_jus_ckgl) FROM train
