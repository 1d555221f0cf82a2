SELECT _index, CASE WHEN isnan(calc_financiamento) THEN NULL ELSE calc_financiamento END AS calc_financiamento, CASE WHEN isnan(calc_custo_total) THEN NULL ELSE calc_custo_total END AS calc_custo_total, CASE WHEN isnan(calc_financiamento_lacuna) THEN NULL ELSE calc_financiamento_lacuna END AS calc_financiamento_lacuna,
  CAST(NULL AS DOUBLE) AS calc_custo_contratacao_evento, CAST(NULL AS DOUBLE) AS calc_custo_instrumentos,
  CAST(NULL AS DOUBLE) AS calc_custo_estudo, CAST(NULL AS DOUBLE) AS calc_custo_deslocacao,
  CAST(NULL AS VARCHAR) AS subactividade_tipo_outro_espec, CAST(NULL AS VARCHAR) AS subactividade_local_inter_deta,
  CAST(NULL AS VARCHAR) AS subactividade_local_reg_detalh, CAST(NULL AS VARCHAR) AS objectivo_pess
FROM submissions
