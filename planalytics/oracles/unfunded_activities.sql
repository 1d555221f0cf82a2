WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
SELECT _index, responsavel_programa, (CASE WHEN isnan(calc_custo_total) THEN NULL ELSE calc_custo_total END) AS calc_custo_total FROM plan p
WHERE (CASE WHEN isnan(calc_custo_total) THEN NULL ELSE calc_custo_total END) > 0
  AND coalesce((CASE WHEN isnan(financiamento_oe) THEN NULL ELSE financiamento_oe END), 0) = 0 AND coalesce((CASE WHEN isnan(financiamento_fundo_global) THEN NULL ELSE financiamento_fundo_global END), 0) = 0
  AND coalesce((CASE WHEN isnan(financiamento_banco_mundial) THEN NULL ELSE financiamento_banco_mundial END), 0) = 0 AND coalesce((CASE WHEN isnan(financiamento_prosaude) THEN NULL ELSE financiamento_prosaude END), 0) = 0
  AND coalesce((CASE WHEN isnan(financiamento_outro_total) THEN NULL ELSE financiamento_outro_total END), 0) = 0
  AND NOT EXISTS (SELECT 1 FROM financiamento_outro f WHERE f._parent_index = p._index AND (CASE WHEN isnan(f.financiamento_outro) THEN NULL ELSE f.financiamento_outro END) > 0)
