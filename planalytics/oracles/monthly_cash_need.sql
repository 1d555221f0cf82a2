WITH plan AS (
  SELECT _index, responsavel_programa, coalesce((CASE WHEN isnan(calc_custo_total) THEN NULL ELSE calc_custo_total END), 0) AS custo, coalesce((CASE WHEN isnan(financiamento_oe) THEN NULL ELSE financiamento_oe END), 0) AS oe
  FROM submissions s WHERE ano_subactividade = '2026' AND NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), calendar AS (
  SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS day
), active AS (
  SELECT DISTINCT d._parent_index AS _index, c.day
  FROM datas_impl d JOIN calendar c ON c.day BETWEEN d.subactividade_data_inicio AND d.subactividade_data_fim
), months AS (
  SELECT _index, month(day) AS mes_num, count(*) / sum(count(*)) OVER (PARTITION BY _index) AS share FROM active GROUP BY _index, month(day)
)
SELECT CAST(months.mes_num AS INTEGER) AS mes_num, responsavel_programa, count(*) AS n_activities, sum(custo * coalesce(share, 1)) AS custo, sum(oe * coalesce(share, 1)) AS oe
FROM plan LEFT JOIN months USING (_index) GROUP BY months.mes_num, responsavel_programa
