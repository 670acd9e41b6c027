-- Window rows numbered in send order: time ascending, null times last, then path, line.
SELECT CAST(row_number() OVER (ORDER BY sent_at ASC NULLS LAST, path, line_no) AS BIGINT) AS position,
       path, line_no, sent_at, p_tpt, t_tpt, p_mon_ckp, t_jus_ckp, p_jus_ckgl, prediction, classe_real
FROM window_rows
