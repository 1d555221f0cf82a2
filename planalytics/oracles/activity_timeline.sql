WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, lp AS (SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'responsavel_programa' GROUP BY code), lt AS (SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'subactividade_tipo' GROUP BY code),
r AS (
  SELECT d._index, d._parent_index, coalesce(lp.label, p.responsavel_programa) AS responsavel_programa,
    coalesce(lt.label, p.subactividade_tipo) AS subactividade_tipo,
    trim(regexp_replace(CASE WHEN length(p.subactividade_titulo) > 100 THEN substr(p.subactividade_titulo, 1, 97) || '...' ELSE p.subactividade_titulo END, '\s+', ' ', 'g')) AS titulo_curto,
    d.subactividade_data_inicio, d.subactividade_data_fim
  FROM datas_impl d JOIN plan p ON p._index = d._parent_index
  LEFT JOIN lp ON lp.code = p.responsavel_programa LEFT JOIN lt ON lt.code = p.subactividade_tipo
), r2 AS (
  SELECT *, coalesce(titulo_curto, 'NA') || ' (' || coalesce(responsavel_programa, 'NA') || ')' AS lane,
    CASE WHEN subactividade_data_inicio = subactividade_data_fim THEN subactividade_data_fim + 1
         WHEN subactividade_data_inicio IS NOT NULL AND subactividade_data_fim IS NOT NULL THEN subactividade_data_fim END AS data_fim_corrigida
  FROM r
), lanes AS (
  SELECT lane, min(subactividade_data_inicio) AS min_start,
    median(datediff('day', DATE '1970-01-01', subactividade_data_inicio)) AS med FROM r2 GROUP BY lane
), lo AS (
  SELECT lane, min_start, CAST(row_number() OVER (ORDER BY min_start DESC NULLS LAST, med DESC NULLS LAST, lane) AS INTEGER) AS lane_order FROM lanes
)
SELECT r2._index, r2._parent_index, r2.responsavel_programa, r2.subactividade_tipo, r2.titulo_curto, r2.lane,
  r2.subactividade_data_inicio, r2.subactividade_data_fim, CAST(r2.data_fim_corrigida AS DATE) AS data_fim_corrigida, lo.min_start, lo.lane_order
FROM r2 JOIN lo ON lo.lane = r2.lane
