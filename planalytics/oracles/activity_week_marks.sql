WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
SELECT DISTINCT d._parent_index AS _index, strftime(CAST(x AS DATE), '%b_%V') AS bucket
FROM datas_impl d JOIN plan p ON p._index = d._parent_index,
LATERAL unnest(generate_series(greatest(d.subactividade_data_inicio, DATE '2026-01-01')::TIMESTAMP,
  least(d.subactividade_data_fim, DATE '2026-12-31')::TIMESTAMP, INTERVAL 1 DAY)) t(x)
WHERE d.subactividade_data_inicio IS NOT NULL AND d.subactividade_data_fim IS NOT NULL
  AND d.subactividade_data_inicio <= d.subactividade_data_fim
