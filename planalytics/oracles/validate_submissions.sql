WITH issues AS (
  SELECT _index, CASE WHEN ano_subactividade IS NULL OR NOT regexp_full_match(trim(ano_subactividade), '[0-9]{4}') THEN 'year_missing'
    WHEN ano_subactividade <> trim(ano_subactividade) THEN 'year_padded' END AS issue, CAST(NULL AS VARCHAR) AS field FROM submissions
  UNION ALL
  SELECT v._index, 'unknown_code', v.field FROM (
    UNPIVOT (SELECT _index, responsavel_programa, responsavel_pf_ma, actividade_prioridade, prioridade_pess, objectivo_especifico,
      subactividade_tipo, subactividade_modalidade, formacao_modalidade, subactividade_local FROM submissions)
    ON COLUMNS(* EXCLUDE (_index)) INTO NAME field VALUE code) v
  WHERE v.code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM choices c WHERE c.field = v.field AND c.code = v.code)
  UNION ALL
  SELECT _index, 'unknown_form', NULL FROM submissions s WHERE NOT EXISTS (SELECT 1 FROM form_catalogue f WHERE f.uid = s.form_uid)
  UNION ALL SELECT _index, 'calc_nan', 'calc_financiamento' FROM submissions WHERE coalesce(isnan(calc_financiamento), false)
  UNION ALL SELECT _index, 'calc_nan', 'calc_custo_total' FROM submissions WHERE coalesce(isnan(calc_custo_total), false)
  UNION ALL SELECT _index, 'calc_nan', 'calc_financiamento_lacuna' FROM submissions WHERE coalesce(isnan(calc_financiamento_lacuna), false)
  UNION ALL SELECT _parent_index, 'interval_open', NULL FROM datas_impl WHERE subactividade_data_inicio IS NULL OR subactividade_data_fim IS NULL
  UNION ALL SELECT _parent_index, 'interval_reversed', NULL FROM datas_impl WHERE subactividade_data_fim < subactividade_data_inicio
  UNION ALL SELECT _parent_index, 'negative_amount', NULL FROM financiamento_outro WHERE financiamento_outro < 0
)
SELECT DISTINCT i._index, i.issue, i.field FROM issues i WHERE i.issue IS NOT NULL AND i._index IN (SELECT _index FROM submissions)
