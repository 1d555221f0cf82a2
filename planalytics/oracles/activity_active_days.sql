WITH v AS (
  SELECT _parent_index, _index, subactividade_data_inicio AS s, subactividade_data_fim AS e FROM datas_impl
  WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
), days AS (
  SELECT DISTINCT _parent_index, d FROM v, LATERAL unnest(generate_series(s::TIMESTAMP, e::TIMESTAMP, INTERVAL 1 DAY)) t(d)
)
SELECT v._parent_index, count(*) AS n_intervals,
  (SELECT count(*) FROM days WHERE days._parent_index = v._parent_index) AS dias_distintos,
  CAST(sum(datediff('day', s, e) + 1) AS BIGINT) AS dias_somados
FROM v GROUP BY v._parent_index
