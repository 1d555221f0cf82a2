WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
SELECT d._parent_index AS _index,
  CAST(coalesce(sum(CASE WHEN subactividade_data_inicio IS NOT NULL AND subactividade_data_fim IS NOT NULL
    THEN datediff('day', subactividade_data_inicio, subactividade_data_fim) END), 0) AS BIGINT) AS duracao_dias
FROM datas_impl d JOIN plan p ON p._index = d._parent_index GROUP BY 1
