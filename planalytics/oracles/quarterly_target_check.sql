WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, x AS (
  SELECT _index, (CASE WHEN isnan(subactividade_meta) THEN NULL ELSE subactividade_meta END) AS m, (CASE WHEN isnan(subactividade_meta_tri_1) THEN NULL ELSE subactividade_meta_tri_1 END) AS q1, (CASE WHEN isnan(subactividade_meta_tri_2) THEN NULL ELSE subactividade_meta_tri_2 END) AS q2,
    (CASE WHEN isnan(subactividade_meta_tri_3) THEN NULL ELSE subactividade_meta_tri_3 END) AS q3, (CASE WHEN isnan(subactividade_meta_tri_4) THEN NULL ELSE subactividade_meta_tri_4 END) AS q4 FROM plan
), y AS (
  SELECT _index, m, coalesce(q1, 0) + coalesce(q2, 0) + coalesce(q3, 0) + coalesce(q4, 0) AS s,
    CASE WHEN m IS NULL OR q1 IS NULL OR q2 IS NULL OR q3 IS NULL OR q4 IS NULL THEN 'incomplete'
         WHEN abs(coalesce(q1, 0) + coalesce(q2, 0) + coalesce(q3, 0) + coalesce(q4, 0) - m) > 1e-9 THEN 'mismatch' END AS status
  FROM x
)
SELECT _index, m AS subactividade_meta, s AS soma_trimestres, status FROM y WHERE status IS NOT NULL
