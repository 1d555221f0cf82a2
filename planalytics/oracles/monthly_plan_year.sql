WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
)
, codes AS {{activity_codes}},
m AS (SELECT CAST(x AS DATE) AS m0, CAST(last_day(x) AS DATE) AS m1, CAST(month(x) AS INTEGER) AS mes_num FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(x)),
rows AS (
  SELECT m.*, d.* FROM datas_impl d JOIN cur c ON c._index = d._parent_index JOIN m
    ON d.subactividade_data_inicio <= m.m1 AND d.subactividade_data_fim >= m.m0
  WHERE d.subactividade_data_inicio IS NOT NULL AND d.subactividade_data_fim IS NOT NULL
)
SELECT r.mes_num, r._index, row_number() OVER (PARTITION BY r.mes_num ORDER BY r._index) AS n, k.codigo_subactividade,
  CASE WHEN r.subactividade_data_inicio >= r.m0 THEN 'Nova (início neste mês no plano)'
       ELSE 'Continua (iniciou em meses anteriores e continua neste mês)' END AS subactividade_classificacao,
  CAST(greatest(datediff('day', greatest(r.subactividade_data_inicio, r.m0), least(r.subactividade_data_fim, r.m1)) + 1, 0) AS BIGINT) AS duracao
FROM rows r LEFT JOIN codes k ON k._index = r._parent_index
