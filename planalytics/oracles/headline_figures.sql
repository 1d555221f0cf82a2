WITH prog AS {{cost_summary_by_programme}},
tipo AS {{cost_summary_by_type}},
obj AS {{cost_summary_by_objective}},
fund AS {{funder_summary}},
pd AS (SELECT responsavel_programa AS k, n, calc_custo_total AS v, position FROM prog WHERE NOT is_total AND responsavel_programa IS NOT NULL),
td AS (SELECT subactividade_tipo AS k, n, calc_custo_total AS v, position FROM tipo WHERE NOT is_total AND subactividade_tipo IS NOT NULL),
od AS (SELECT prioridade_pess AS k, n, calc_custo_total AS v, position FROM obj WHERE NOT is_total AND prioridade_pess IS NOT NULL),
fd AS (SELECT financiador_detalhe AS k, n, financiamento AS v, position FROM fund WHERE NOT is_total AND financiador_detalhe IS NOT NULL)
SELECT
  (SELECT n FROM prog WHERE is_total) AS n_actividades,
  (SELECT calc_custo_total FROM prog WHERE is_total) AS custo_total,
  (SELECT n FROM fund WHERE is_total) AS n_contribuicoes,
  (SELECT k FROM pd ORDER BY n DESC, position LIMIT 1) AS programa_n,
  (SELECT n FROM pd ORDER BY n DESC, position LIMIT 1) AS programa_n_valor,
  (SELECT k FROM pd ORDER BY position LIMIT 1) AS programa_custo,
  (SELECT v FROM pd ORDER BY position LIMIT 1) AS programa_custo_valor,
  (SELECT k FROM td ORDER BY n DESC, position LIMIT 1) AS tipo_n,
  (SELECT n FROM td ORDER BY n DESC, position LIMIT 1) AS tipo_n_valor,
  (SELECT k FROM td ORDER BY position LIMIT 1) AS tipo_custo,
  (SELECT v FROM td ORDER BY position LIMIT 1) AS tipo_custo_valor,
  (SELECT k FROM od ORDER BY position LIMIT 1) AS objectivo_custo,
  (SELECT v FROM od ORDER BY position LIMIT 1) AS objectivo_custo_valor,
  (SELECT string_agg(k, ', ' ORDER BY position) FROM fd WHERE position <= 3) AS top_financiadores,
  (SELECT k FROM fd ORDER BY v, position LIMIT 1) AS menor_financiador,
  (SELECT v FROM fd ORDER BY v, position LIMIT 1) AS menor_financiador_valor
