WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, lb AS (SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'subactividade_local' GROUP BY code), x AS (
  SELECT coalesce(lb.label, p.subactividade_local) AS k, lb.ordinal AS o, p.* FROM plan p LEFT JOIN lb ON lb.code = p.subactividade_local
), g AS (
  SELECT k AS subactividade_local, count(*) AS n, min(o) AS o, coalesce(sum((CASE WHEN isnan(calc_custo_total) THEN NULL ELSE calc_custo_total END)), 0) AS calc_custo_total, coalesce(sum((CASE WHEN isnan(financiamento_oe) THEN NULL ELSE financiamento_oe END)), 0) AS financiamento_oe, coalesce(sum((CASE WHEN isnan(financiamento_prosaude) THEN NULL ELSE financiamento_prosaude END)), 0) AS financiamento_prosaude, coalesce(sum((CASE WHEN isnan(financiamento_outro_total) THEN NULL ELSE financiamento_outro_total END)), 0) AS financiamento_outro_total, coalesce(sum((CASE WHEN isnan(calc_financiamento_lacuna) THEN NULL ELSE calc_financiamento_lacuna END)), 0) AS calc_financiamento_lacuna FROM x GROUP BY k
), r AS (
  SELECT subactividade_local, n, calc_custo_total, financiamento_oe, financiamento_prosaude, financiamento_outro_total, calc_financiamento_lacuna, false AS is_total,
    CAST(row_number() OVER (ORDER BY calc_custo_total DESC, subactividade_local IS NULL, o NULLS LAST, subactividade_local) AS INTEGER) AS position FROM g
)
SELECT * FROM r UNION ALL
SELECT 'Total', CAST(coalesce(sum(n), 0) AS BIGINT), coalesce(sum(calc_custo_total), 0), coalesce(sum(financiamento_oe), 0), coalesce(sum(financiamento_prosaude), 0), coalesce(sum(financiamento_outro_total), 0), coalesce(sum(calc_financiamento_lacuna), 0), true, CAST(count(*) + 1 AS INTEGER) FROM r
