WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
SELECT lower(trim(regexp_replace(g.geo_nome_geo_label, '\s+', ' ', 'g'))) AS place, count(*) AS n_rows, count(DISTINCT g._parent_index) AS n_parents,
  coalesce(sum((CASE WHEN isnan(g.meta_geo) THEN NULL ELSE g.meta_geo END)), 0) AS meta_total, count(DISTINCT g.geo_nome_geo_label) AS n_variantes
FROM geografia_impl g JOIN plan p ON p._index = g._parent_index GROUP BY 1
