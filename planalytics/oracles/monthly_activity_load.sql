WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, v AS (
  SELECT d._parent_index, p.responsavel_programa, d.subactividade_data_inicio AS s, d.subactividade_data_fim AS e
  FROM datas_impl d JOIN plan p ON p._index = d._parent_index
  WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
), m AS (SELECT CAST(x AS DATE) AS m0, CAST(last_day(x) AS DATE) AS m1, month(x) AS mes_num FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(x)),
c AS (SELECT m.mes_num, v.responsavel_programa, v._parent_index, datediff('day', greatest(v.s, m.m0), least(v.e, m.m1)) + 1 AS d
  FROM v JOIN m ON v.s <= m.m1 AND v.e >= m.m0)
SELECT CAST(mes_num AS INTEGER) AS mes_num, responsavel_programa, count(DISTINCT _parent_index) AS n_activities, CAST(sum(d) AS BIGINT) AS dias FROM c GROUP BY 1, 2
