-- Typed rows of every usable log file.
SELECT path, line_no, batch_id, timestamp_envio, sent_at, p_tpt, t_tpt, p_mon_ckp, t_jus_ckp,
       p_jus_ckgl, prediction, classe_real
FROM log_rows
