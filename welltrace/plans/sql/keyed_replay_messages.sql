-- 1000 keyed draws of replay rows, each with the values its message carries.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS rn FROM replay_readings
),
draws AS (
  SELECT range AS draw_no,
         CAST(('0x' || substr(md5('42:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT)
           % (SELECT count(*) FROM replay_readings) AS rn
  FROM range(0, 1000)
)
SELECT CAST(d.draw_no AS BIGINT) AS draw_no, n.line_no,
       n.p_tpt, n.t_tpt, n.p_mon_ckp, n.t_jus_ckp, n.p_jus_ckgl,
       TRY_CAST(trunc(TRY_CAST(trim(n.classe) AS DOUBLE)) AS INTEGER) AS classe_real,
       strftime(n.measured_at, '%Y-%m-%d %H:%M:%S') AS timestamp_envio
FROM draws d JOIN numbered n USING (rn)
