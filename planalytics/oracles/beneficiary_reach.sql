WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
SELECT lower(trim(regexp_replace(subactividade_beneficiario, '\s+', ' ', 'g'))) AS grupo, count(*) AS n_activities,
  coalesce(sum((CASE WHEN isnan(subactividade_meta) THEN NULL ELSE subactividade_meta END)), 0) AS meta_total, count(DISTINCT subactividade_beneficiario) AS n_variantes
FROM plan GROUP BY 1
