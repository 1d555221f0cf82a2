WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, kids AS (
  SELECT f._parent_index, f._index, f.financiamento_outro_especificacao AS spec, trim(f.financiamento_outro_especificacao_) AS txt,
    list_filter(string_split_regex(trim(f.financiamento_outro_especificacao), '\s+'), lambda x: x <> '') AS codes
  FROM financiamento_outro f JOIN plan p ON p._index = f._parent_index
), names AS (
  SELECT _parent_index, 0 AS grp, _index AS o1, pos AS o2,
    CASE code WHEN 'fonte_cdc' THEN 'CDC/COAG' WHEN 'fonte_fdc' THEN 'FDC' WHEN 'fonte_fnuap' THEN 'FNUAP' WHEN 'fonte_gavi' THEN 'GAVI'
      WHEN 'fonte_oim' THEN 'OIM' WHEN 'fonte_oms' THEN 'OMS' WHEN 'fonte_pepfar' THEN 'PEPFAR' WHEN 'fonte_prosaude' THEN 'ProSaude'
      WHEN 'fonte_rti' THEN 'RTI' WHEN 'fonte_unicef' THEN 'UNICEF' END AS name
  FROM kids, LATERAL (SELECT unnest(codes) AS code, generate_subscripts(codes, 1) AS pos) u
  UNION ALL
  SELECT _parent_index, 0, _index, 1000000, txt FROM kids WHERE list_contains(codes, 'fonte_outros') AND txt IS NOT NULL AND txt <> ''
  UNION ALL SELECT _index, 1, 0, 0, 'OE' FROM plan WHERE coalesce(CASE WHEN isnan(financiamento_oe) THEN NULL ELSE financiamento_oe END <> 0, false)
  UNION ALL SELECT _index, 1, 1, 0, 'Fundo Global' FROM plan WHERE coalesce(CASE WHEN isnan(financiamento_fundo_global) THEN NULL ELSE financiamento_fundo_global END <> 0, false)
  UNION ALL SELECT _index, 1, 2, 0, 'Banco Mundial' FROM plan WHERE coalesce(CASE WHEN isnan(financiamento_banco_mundial) THEN NULL ELSE financiamento_banco_mundial END <> 0, false)
  UNION ALL SELECT _index, 1, 3, 0, 'ProSaude' FROM plan WHERE coalesce(CASE WHEN isnan(financiamento_prosaude) THEN NULL ELSE financiamento_prosaude END <> 0, false)
), firsts AS (
  SELECT _parent_index, name, min((grp, o1, o2)) AS o FROM names WHERE name IS NOT NULL GROUP BY 1, 2
), lists AS (
  SELECT _parent_index, string_agg(name, ', ' ORDER BY o) AS financiador, count(*) AS n_financiador FROM firsts GROUP BY 1
)
SELECT p._index, l.financiador, l.n_financiador FROM plan p LEFT JOIN lists l ON l._parent_index = p._index
