WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, lp AS (SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'responsavel_programa' GROUP BY code), lf AS (SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'responsavel_pf_ma' GROUP BY code), lt AS (SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'subactividade_tipo' GROUP BY code), ll AS (SELECT code, min(label) AS label, min(ordinal) AS ordinal FROM choices WHERE field = 'subactividade_local' GROUP BY code),
dims AS (
  SELECT p._index, coalesce(lp.label, p.responsavel_programa) AS responsavel_programa, coalesce(lf.label, p.responsavel_pf_ma) AS responsavel_pf_ma,
    coalesce(lt.label, p.subactividade_tipo) AS subactividade_tipo, p.prioridade_pess, coalesce(ll.label, p.subactividade_local) AS subactividade_local,
    (CASE WHEN isnan(p.financiamento_oe) THEN NULL ELSE p.financiamento_oe END) AS oe, (CASE WHEN isnan(p.financiamento_prosaude) THEN NULL ELSE p.financiamento_prosaude END) AS ps
  FROM plan p LEFT JOIN lp ON lp.code = p.responsavel_programa LEFT JOIN lf ON lf.code = p.responsavel_pf_ma
  LEFT JOIN lt ON lt.code = p.subactividade_tipo LEFT JOIN ll ON ll.code = p.subactividade_local
), ledger AS (
  SELECT _index, CAST(NULL AS BIGINT) AS source_index, responsavel_programa, responsavel_pf_ma, subactividade_tipo, prioridade_pess, subactividade_local,
    'OE' AS financiador, 'OE' AS financiador_detalhe, oe AS valor FROM dims WHERE oe > 0
  UNION ALL
  SELECT _index, NULL, responsavel_programa, responsavel_pf_ma, subactividade_tipo, prioridade_pess, subactividade_local,
    'ProSaude', 'ProSaude', ps FROM dims WHERE ps > 0
  UNION ALL
  SELECT d._index, f._index, d.responsavel_programa, d.responsavel_pf_ma, d.subactividade_tipo, d.prioridade_pess, d.subactividade_local, 'Outro',
    CASE replace(f.financiamento_outro_especificacao, 'fonte_', '') WHEN 'banco_mundial' THEN 'Banco Mundial' WHEN 'cdc' THEN 'CDC/COAG'
      WHEN 'fdc' THEN 'FDC' WHEN 'fnuap' THEN 'FNUAP' WHEN 'fundo_global' THEN 'Fundo Global' WHEN 'gavi' THEN 'GAVI' WHEN 'oim' THEN 'OIM'
      WHEN 'oms' THEN 'OMS' WHEN 'pepfar_1' THEN 'PEPFAR' WHEN 'prosaude' THEN 'ProSaude' WHEN 'rti' THEN 'RTI' WHEN 'unicef' THEN 'UNICEF'
      WHEN 'outros' THEN 'Outra' ELSE 'Outro' END,
    (CASE WHEN isnan(f.financiamento_outro) THEN NULL ELSE f.financiamento_outro END)
  FROM financiamento_outro f JOIN dims d ON d._index = f._parent_index WHERE (CASE WHEN isnan(f.financiamento_outro) THEN NULL ELSE f.financiamento_outro END) > 0
)
, g AS (SELECT responsavel_programa, financiador_detalhe, count(*) AS n, sum(valor) AS valor FROM ledger GROUP BY 1, 2)
SELECT *, valor / sum(valor) OVER (PARTITION BY responsavel_programa) AS share FROM g
