WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, k AS (
  SELECT f._parent_index, (CASE WHEN isnan(f.financiamento_outro) THEN NULL ELSE f.financiamento_outro END) AS amt,
    list_distinct(list_filter(string_split_regex(trim(f.financiamento_outro_especificacao), '\s+'), lambda x: x <> '')) AS codes
  FROM financiamento_outro f JOIN plan p ON p._index = f._parent_index WHERE f.financiamento_outro_especificacao IS NOT NULL
), u AS (SELECT _parent_index, amt, len(codes) AS kk, unnest(codes) AS code FROM k)
SELECT code, count(*) AS n_rows, count(DISTINCT _parent_index) AS n_parents,
  coalesce(sum(amt) FILTER (WHERE kk = 1), 0) AS amount_sole, coalesce(sum(amt) FILTER (WHERE kk > 1), 0) AS amount_shared
FROM u GROUP BY 1
