-- The last 50 window rows in send order, numbered from the oldest of them.
SELECT CAST(row_number() OVER (ORDER BY sent_at ASC NULLS LAST, path, line_no) AS INTEGER) AS position,
       path, line_no, sent_at, p_tpt, t_tpt, p_mon_ckp, t_jus_ckp, p_jus_ckgl, prediction, classe_real
FROM (SELECT * FROM window_rows ORDER BY sent_at DESC NULLS FIRST, path DESC, line_no DESC LIMIT 50) t
