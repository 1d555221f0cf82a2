WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, l AS (SELECT code, min(label) AS label FROM choices WHERE field = 'subactividade_local' GROUP BY code),
x AS (SELECT p._index, coalesce(l.label, p.subactividade_local) AS lab, p.subactividade_meta AS m, (CASE WHEN isnan(p.financiamento_oe) THEN NULL ELSE p.financiamento_oe END) + (CASE WHEN isnan(p.financiamento_fundo_global) THEN NULL ELSE p.financiamento_fundo_global END) + (CASE WHEN isnan(p.financiamento_banco_mundial) THEN NULL ELSE p.financiamento_banco_mundial END) + (CASE WHEN isnan(p.financiamento_prosaude) THEN NULL ELSE p.financiamento_prosaude END) + (CASE WHEN isnan(p.financiamento_outro_total) THEN NULL ELSE p.financiamento_outro_total END) AS ft
  FROM plan p LEFT JOIN l ON l.code = p.subactividade_local)
SELECT _index,
  CASE WHEN lab IN ('Nivel Internacional', 'Nivel Central') THEN lab || ' (' ||
    (CASE WHEN m = floor(m) THEN CAST(CAST(m AS BIGINT) AS VARCHAR) ELSE CAST(m AS VARCHAR) END) || ')' ELSE lab END AS localizacao,
  ft AS financiamento_total FROM x
