WITH plan AS (
  SELECT s.responsavel_programa AS code, (CASE WHEN isnan(s.calc_custo_total) THEN NULL ELSE s.calc_custo_total END) AS cf, (CASE WHEN isnan(s.calc_financiamento_lacuna) THEN NULL ELSE s.calc_financiamento_lacuna END) AS lf,
    r.calc_custo_total AS cr, r.calc_financiamento_lacuna AS lr
  FROM submissions s JOIN {{recompute_budget}} r USING (_index)
  WHERE s.ano_subactividade = '2026' AND NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), labels AS (
  SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'responsavel_programa' GROUP BY code
), g AS (
  SELECT coalesce(label, code) AS k, min(ordinal) AS o, count(*) AS n, coalesce(sum(cf), 0) AS cf, coalesce(sum(cr), 0) AS cr, coalesce(sum(lf), 0) AS lf, coalesce(sum(lr), 0) AS lr
  FROM plan LEFT JOIN labels USING (code) GROUP BY k
)
SELECT k AS responsavel_programa, n, cf AS custo_formulario, cr AS custo_recalculado, lf AS lacuna_formulario, lr AS lacuna_recalculada, false AS is_total,
  CAST(row_number() OVER (ORDER BY cr DESC, k IS NULL, o NULLS LAST, k) AS INTEGER) AS position
FROM g
UNION ALL
SELECT 'Total', CAST(coalesce(sum(n), 0) AS BIGINT), coalesce(sum(cf), 0), coalesce(sum(cr), 0), coalesce(sum(lf), 0), coalesce(sum(lr), 0), true, CAST(count(*) + 1 AS INTEGER) FROM g
