WITH v AS (
  SELECT _parent_index, _index, subactividade_data_inicio AS s, subactividade_data_fim AS e FROM datas_impl
  WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
), f AS (
  SELECT *, max(e) OVER (PARTITION BY _parent_index ORDER BY s, e, _index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM v
), g AS (
  SELECT *, sum(CASE WHEN pe IS NULL OR s > pe + 1 THEN 1 ELSE 0 END) OVER (PARTITION BY _parent_index ORDER BY s, e, _index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM f
)
SELECT _parent_index, CAST(seq AS INTEGER) AS seq, min(s) AS data_inicio, max(e) AS data_fim, count(*) AS n_intervals FROM g GROUP BY 1, 2
