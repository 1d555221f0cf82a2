WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
)
, y AS (
  SELECT responsavel_programa, ano_subactividade AS a, (CASE WHEN isnan(calc_custo_total) THEN NULL ELSE calc_custo_total END) AS c FROM cur WHERE ano_subactividade IN ('2026', '2025')
), g AS (
  SELECT responsavel_programa,
    count(*) FILTER (WHERE a = '2026') AS n_ano, count(*) FILTER (WHERE a = '2025') AS n_anterior,
    coalesce(sum(c) FILTER (WHERE a = '2026'), 0) AS custo_ano, coalesce(sum(c) FILTER (WHERE a = '2025'), 0) AS custo_anterior
  FROM y GROUP BY 1
)
SELECT *, custo_ano - custo_anterior AS variacao, CASE WHEN custo_anterior <> 0 THEN custo_ano / custo_anterior END AS razao FROM g
