WITH v AS (
  SELECT _parent_index, _index, subactividade_data_inicio AS s, subactividade_data_fim AS e FROM datas_impl
  WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
)
SELECT a._parent_index, a._index AS index_a, b._index AS index_b,
  CAST(datediff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1 AS BIGINT) AS overlap_dias
FROM v a JOIN v b ON a._parent_index = b._parent_index AND a._index < b._index AND a.s <= b.e AND b.s <= a.e
