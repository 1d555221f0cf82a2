WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, k AS (
  SELECT _parent_index, max(CASE WHEN subactividade_data_inicio IS NOT NULL AND subactividade_data_fim IS NOT NULL
    AND subactividade_data_inicio <= subactividade_data_fim THEN 1 ELSE 0 END) AS valid
  FROM datas_impl GROUP BY 1
)
SELECT p._index, p.responsavel_programa, CASE WHEN k.valid IS NULL THEN 'no_dates' ELSE 'only_invalid' END AS reason
FROM plan p LEFT JOIN k ON k._parent_index = p._index WHERE coalesce(k.valid, 0) = 0
