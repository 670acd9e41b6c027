-- The replay table's five sensors and class text, unchanged.
SELECT p_tpt, t_tpt, p_mon_ckp, t_jus_ckp, p_jus_ckgl, classe
FROM replay_readings
