SELECT _index,
  coalesce((CASE WHEN isnan(custo_alimentacao) THEN NULL ELSE custo_alimentacao END), 0) + coalesce((CASE WHEN isnan(custo_alojamento) THEN NULL ELSE custo_alojamento END), 0) + coalesce((CASE WHEN isnan(custo_material) THEN NULL ELSE custo_material END), 0) + coalesce((CASE WHEN isnan(calc_custo_contratacao) THEN NULL ELSE calc_custo_contratacao END), 0) AS calc_custo_total,
  coalesce((CASE WHEN isnan(custo_alimentacao) THEN NULL ELSE custo_alimentacao END), 0) + coalesce((CASE WHEN isnan(custo_alojamento) THEN NULL ELSE custo_alojamento END), 0) + coalesce((CASE WHEN isnan(custo_material) THEN NULL ELSE custo_material END), 0) + coalesce((CASE WHEN isnan(calc_custo_contratacao) THEN NULL ELSE calc_custo_contratacao END), 0) - (CASE WHEN isnan(calc_financiamento) THEN NULL ELSE calc_financiamento END) AS calc_financiamento_lacuna
FROM submissions
