WITH chains AS (
  SELECT coalesce(r.first_uuid, s._uuid) AS chain, s.* FROM {{resolve_edit_chains}} r JOIN submissions s USING (_index)
), months AS (
  SELECT DISTINCT CAST(date_trunc('month', _submission_time) AS DATE) AS mes FROM submissions WHERE _submission_time IS NOT NULL
), standing AS (
  SELECT m.mes, c.* FROM months m JOIN chains c ON c._submission_time < m.mes + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.mes, c.chain ORDER BY c._submission_time DESC, c._id DESC) = 1
)
SELECT mes, responsavel_programa, count(*) AS n, coalesce(sum((CASE WHEN isnan(calc_custo_total) THEN NULL ELSE calc_custo_total END)), 0) AS custo,
  coalesce(sum((CASE WHEN isnan(calc_financiamento_lacuna) THEN NULL ELSE calc_financiamento_lacuna END)), 0) AS lacuna
FROM standing WHERE ano_subactividade = '2026' GROUP BY mes, responsavel_programa
