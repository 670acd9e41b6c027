-- Support-weighted F1 of the window's labelled rows.
SELECT CAST(sum(s) AS BIGINT) AS labelled,
       CASE WHEN sum(s) > 0 THEN sum(s * 2.0 * tp / (s + p)) / sum(s) END AS weighted_f1
FROM (
  SELECT c,
         (SELECT count(*) FROM window_rows w WHERE w.classe_real = c) AS s,
         (SELECT count(*) FROM window_rows w WHERE w.classe_real IS NOT NULL AND w.prediction = c) AS p,
         (SELECT count(*) FROM window_rows w WHERE w.classe_real = c AND w.prediction = c) AS tp
  FROM (SELECT DISTINCT classe_real AS c FROM window_rows WHERE classe_real IS NOT NULL) k
) per_class
