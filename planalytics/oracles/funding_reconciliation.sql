WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
SELECT _index, (CASE WHEN isnan(financiamento_oe) THEN NULL ELSE financiamento_oe END) + (CASE WHEN isnan(financiamento_fundo_global) THEN NULL ELSE financiamento_fundo_global END) + (CASE WHEN isnan(financiamento_banco_mundial) THEN NULL ELSE financiamento_banco_mundial END) + (CASE WHEN isnan(financiamento_prosaude) THEN NULL ELSE financiamento_prosaude END) + (CASE WHEN isnan(financiamento_outro_total) THEN NULL ELSE financiamento_outro_total END) AS financiamento_soma, (CASE WHEN isnan(calc_financiamento) THEN NULL ELSE calc_financiamento END) - ((CASE WHEN isnan(financiamento_oe) THEN NULL ELSE financiamento_oe END) + (CASE WHEN isnan(financiamento_fundo_global) THEN NULL ELSE financiamento_fundo_global END) + (CASE WHEN isnan(financiamento_banco_mundial) THEN NULL ELSE financiamento_banco_mundial END) + (CASE WHEN isnan(financiamento_prosaude) THEN NULL ELSE financiamento_prosaude END) + (CASE WHEN isnan(financiamento_outro_total) THEN NULL ELSE financiamento_outro_total END)) AS diferenca_financiamento,
  coalesce((CASE WHEN isnan(custo_alimentacao) THEN NULL ELSE custo_alimentacao END), 0) + coalesce((CASE WHEN isnan(custo_alojamento) THEN NULL ELSE custo_alojamento END), 0) + coalesce((CASE WHEN isnan(custo_material) THEN NULL ELSE custo_material END), 0) + coalesce((CASE WHEN isnan(calc_custo_contratacao) THEN NULL ELSE calc_custo_contratacao END), 0) AS custo_recalculado, (CASE WHEN isnan(calc_custo_total) THEN NULL ELSE calc_custo_total END) - (coalesce((CASE WHEN isnan(custo_alimentacao) THEN NULL ELSE custo_alimentacao END), 0) + coalesce((CASE WHEN isnan(custo_alojamento) THEN NULL ELSE custo_alojamento END), 0) + coalesce((CASE WHEN isnan(custo_material) THEN NULL ELSE custo_material END), 0) + coalesce((CASE WHEN isnan(calc_custo_contratacao) THEN NULL ELSE calc_custo_contratacao END), 0)) AS diferenca_custo FROM cur
