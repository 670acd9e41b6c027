-- Confusion cells over the labelled rows of the 50 highest batch ids.
WITH labelled AS (SELECT * FROM batch_rows WHERE classe_real IS NOT NULL),
cells AS (
  SELECT a.classe_real, p.prediction,
         CAST((SELECT count(*) FROM labelled l WHERE l.classe_real = a.classe_real AND l.prediction = p.prediction) AS BIGINT) AS n
  FROM (SELECT DISTINCT classe_real FROM labelled) a, (SELECT DISTINCT prediction FROM labelled) p
)
SELECT classe_real, prediction, n, max(n) OVER () AS max_n,
       max(n) OVER () > 0 AND n >= max(n) OVER () / 2.0 AS strong
FROM cells
