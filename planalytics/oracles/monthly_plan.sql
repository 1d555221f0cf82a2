WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
)
, codes AS {{activity_codes}},
lp AS (SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'responsavel_programa' GROUP BY code), lo AS (SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'objectivo_especifico' GROUP BY code), lt AS (SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'subactividade_tipo' GROUP BY code), lm AS (SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'formacao_modalidade' GROUP BY code),
rows AS (
  SELECT d.* FROM datas_impl d JOIN cur c ON c._index = d._parent_index
  WHERE d.subactividade_data_inicio IS NOT NULL AND d.subactividade_data_fim IS NOT NULL
    AND d.subactividade_data_inicio <= DATE '2026-02-28' AND d.subactividade_data_fim >= DATE '2026-02-01'
)
SELECT r._index, row_number() OVER (ORDER BY r._index) AS n, 'Fevereiro' AS mes,
  coalesce(lp.label, c.responsavel_programa) AS responsavel_programa, coalesce(lo.label, c.objectivo_especifico) AS objectivo_especifico,
  c.subactividade_titulo, k.codigo_subactividade, coalesce(lt.label, c.subactividade_tipo) AS subactividade_tipo,
  coalesce(lm.label, c.formacao_modalidade) AS formacao_modalidade,
  CASE WHEN r.subactividade_data_inicio >= DATE '2026-02-01' THEN 'Nova (início neste mês no plano)'
       ELSE 'Continua (iniciou em meses anteriores e continua neste mês)' END AS subactividade_classificacao,
  r.subactividade_data_inicio, r.subactividade_data_fim,
  CAST(greatest(datediff('day', greatest(r.subactividade_data_inicio, DATE '2026-02-01'), least(r.subactividade_data_fim, DATE '2026-02-28')) + 1, 0) AS BIGINT) AS duracao
FROM rows r JOIN cur c ON c._index = r._parent_index
LEFT JOIN codes k ON k._index = r._parent_index
LEFT JOIN lp ON lp.code = c.responsavel_programa LEFT JOIN lo ON lo.code = c.objectivo_especifico
LEFT JOIN lt ON lt.code = c.subactividade_tipo LEFT JOIN lm ON lm.code = c.formacao_modalidade
