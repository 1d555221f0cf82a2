WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
SELECT trim(ano_subactividade) AS ano, responsavel_programa,
  CASE WHEN _submission_time < make_timestamp(CAST(trim(ano_subactividade) AS INTEGER), 1, 1, 0, 0, 0) THEN 'before_year'
       WHEN _submission_time < make_timestamp(CAST(trim(ano_subactividade) AS INTEGER) + 1, 1, 1, 0, 0, 0) THEN 'in_year'
       ELSE 'after_year' END AS timing, count(*) AS n
FROM cur WHERE regexp_full_match(trim(ano_subactividade), '[0-9]{4}') GROUP BY 1, 2, 3
