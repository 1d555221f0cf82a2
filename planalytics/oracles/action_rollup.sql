WITH coded AS (
WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026'),
lab AS (SELECT code, min(label) AS label FROM choices WHERE field = 'responsavel_programa' GROUP BY code),
ranks AS (
  SELECT responsavel_programa, accao_estrategica_descricao,
         dense_rank() OVER (PARTITION BY responsavel_programa ORDER BY accao_estrategica_descricao COLLATE "C") AS r
  FROM (SELECT DISTINCT responsavel_programa, accao_estrategica_descricao FROM plan WHERE accao_estrategica_descricao IS NOT NULL) x
)
SELECT p._index, p.responsavel_programa, p.accao_estrategica_descricao, p.calc_custo_total AS __c, p.subactividade_meta AS __m,
  'PLAN-' || coalesce(l.label, p.responsavel_programa, 'NA') || '-A' || coalesce(CAST(r.r AS VARCHAR), 'NA') AS codigo_actividade,
  'PLAN-' || coalesce(l.label, p.responsavel_programa, 'NA') || '-A' || coalesce(CAST(r.r AS VARCHAR), 'NA') || '.' ||
   CAST(row_number() OVER (PARTITION BY p.responsavel_programa, p.accao_estrategica_descricao ORDER BY p._index) AS VARCHAR) AS codigo_subactividade
FROM plan p
LEFT JOIN lab l ON l.code = p.responsavel_programa
LEFT JOIN ranks r ON r.responsavel_programa IS NOT DISTINCT FROM p.responsavel_programa AND r.accao_estrategica_descricao = p.accao_estrategica_descricao

)
SELECT codigo_actividade, responsavel_programa, accao_estrategica_descricao, count(*) AS n,
  coalesce(sum((CASE WHEN isnan(__c) THEN NULL ELSE __c END)), 0) AS custo, coalesce(sum((CASE WHEN isnan(__m) THEN NULL ELSE __m END)), 0) AS meta FROM coded GROUP BY 1, 2, 3
