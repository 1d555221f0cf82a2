WITH v AS (
  UNPIVOT (SELECT _index, responsavel_programa, responsavel_pf_ma, actividade_prioridade, prioridade_pess, objectivo_especifico,
    subactividade_tipo, subactividade_modalidade, formacao_modalidade, subactividade_local FROM submissions)
  ON COLUMNS(* EXCLUDE (_index)) INTO NAME field VALUE code
)
SELECT field, code, count(*) AS n_rows,
  EXISTS (SELECT 1 FROM choices c WHERE c.field = v.field AND c.code = v.code) AS has_label
FROM v WHERE code IS NOT NULL GROUP BY field, code
