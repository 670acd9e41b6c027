-- 1000 keyed draws: draw j takes the row numbered h(j) mod N in line_no order.
WITH numbered AS (
  SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS rn FROM replay_readings
),
draws AS (
  SELECT range AS draw_no,
         CAST(('0x' || substr(md5('42:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT)
           % (SELECT count(*) FROM replay_readings) AS rn
  FROM range(0, 1000)
)
SELECT CAST(d.draw_no AS BIGINT) AS draw_no, n.line_no
FROM draws d JOIN numbered n USING (rn)
