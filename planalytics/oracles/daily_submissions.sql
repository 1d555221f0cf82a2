WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, d AS (SELECT CAST(_submission_time AS DATE) AS day, count(*) AS n FROM plan GROUP BY 1)
SELECT day, n, n = (SELECT max(n) FROM d) AS is_peak FROM d
