WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, g AS (
  SELECT trim(ano_subactividade) AS ano, responsavel_programa, count(*) AS n,
    coalesce(sum((CASE WHEN isnan(calc_custo_total) THEN NULL ELSE calc_custo_total END)), 0) AS custo, coalesce(sum((CASE WHEN isnan(calc_financiamento) THEN NULL ELSE calc_financiamento END)), 0) AS financiamento,
    coalesce(sum((CASE WHEN isnan(calc_financiamento_lacuna) THEN NULL ELSE calc_financiamento_lacuna END)), 0) AS lacuna
  FROM cur WHERE regexp_full_match(trim(ano_subactividade), '[0-9]{4}') GROUP BY 1, 2
)
SELECT *, CASE WHEN custo <> 0 THEN lacuna / custo END AS gap_share FROM g
