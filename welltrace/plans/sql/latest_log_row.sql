-- The last window row in send order.
SELECT path, line_no, sent_at, p_tpt, t_tpt, p_mon_ckp, t_jus_ckp, p_jus_ckgl, prediction, classe_real
FROM window_rows
ORDER BY sent_at DESC NULLS FIRST, path DESC, line_no DESC
LIMIT 1
