WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, g AS (
  SELECT g.* FROM geografia_impl g JOIN plan p ON p._index = g._parent_index
), pf AS (SELECT geo_nome_geo_label AS pl, min(_index) AS pfirst FROM g GROUP BY 1),
tf AS (SELECT _parent_index, geo_nome_geo_label AS pl, meta_geo AS t, min(_index) AS tfirst FROM g GROUP BY 1, 2, 3),
items AS (
  SELECT g._parent_index, g._index, pf.pfirst, tf.tfirst,
    coalesce(g.geo_nome_geo_label, 'NA') || ' (' ||
    coalesce(CASE WHEN g.meta_geo = floor(g.meta_geo) THEN CAST(CAST(g.meta_geo AS BIGINT) AS VARCHAR) ELSE CAST(g.meta_geo AS VARCHAR) END, 'NA') || ')' AS item
  FROM g JOIN pf ON pf.pl IS NOT DISTINCT FROM g.geo_nome_geo_label
  JOIN tf ON tf._parent_index = g._parent_index AND tf.pl IS NOT DISTINCT FROM g.geo_nome_geo_label AND tf.t IS NOT DISTINCT FROM g.meta_geo
)
SELECT _parent_index AS _index, string_agg(item, ', ' ORDER BY pfirst, tfirst, _index) AS localizacao FROM items GROUP BY 1
