-- A message round trip returns each replay row's own values.
SELECT line_no, p_tpt, t_tpt, p_mon_ckp, t_jus_ckp, p_jus_ckgl,
       TRY_CAST(trunc(TRY_CAST(trim(classe) AS DOUBLE)) AS INTEGER) AS classe_real,
       strftime(measured_at, '%Y-%m-%d %H:%M:%S') AS timestamp_envio
FROM replay_readings
