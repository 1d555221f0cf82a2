WITH plan AS (
  SELECT s._index, s.financiamento_oe, s.financiamento_prosaude,
    coalesce(a.label, s.responsavel_programa) AS responsavel_programa, coalesce(b.label, s.responsavel_pf_ma) AS responsavel_pf_ma,
    coalesce(c.label, s.subactividade_tipo) AS subactividade_tipo, coalesce(d.label, s.prioridade_pess) AS prioridade_pess,
    coalesce(e.label, s.subactividade_local) AS subactividade_local
  FROM submissions s
  LEFT JOIN choices a ON a.field = 'responsavel_programa' AND a.code = s.responsavel_programa
  LEFT JOIN choices b ON b.field = 'responsavel_pf_ma' AND b.code = s.responsavel_pf_ma
  LEFT JOIN choices c ON c.field = 'subactividade_tipo' AND c.code = s.subactividade_tipo
  LEFT JOIN choices d ON d.field = 'prioridade_pess' AND d.code = s.prioridade_pess
  LEFT JOIN choices e ON e.field = 'subactividade_local' AND e.code = s.subactividade_local
  WHERE s.ano_subactividade = '2026' AND NOT EXISTS (SELECT 1 FROM submissions n WHERE n.meta_deprecated_id = s._uuid)
), parts AS (
  SELECT p.*, f._index AS source_index, 'OE' AS financiador, 'OE' AS financiador_detalhe, financiamento_oe AS valor FROM financiamento_outro f JOIN plan p ON p._index = f._parent_index
  UNION ALL
  SELECT p.*, f._index, 'ProSaude', 'ProSaude', financiamento_prosaude FROM financiamento_outro f JOIN plan p ON p._index = f._parent_index
  UNION ALL
  SELECT p.*, l.source_index, 'Outro', l.financiador_detalhe, l.valor FROM {{funding_ledger}} l JOIN plan p USING (_index) WHERE l.financiador = 'Outro'
)
SELECT _index, source_index, responsavel_programa, responsavel_pf_ma, subactividade_tipo, prioridade_pess, subactividade_local, financiador, financiador_detalhe, valor
FROM parts WHERE (CASE WHEN isnan(valor) THEN NULL ELSE valor END) > 0
