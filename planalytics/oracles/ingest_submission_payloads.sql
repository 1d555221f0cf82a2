WITH d AS (SELECT DISTINCT ON (delivery_id) delivery_id, received_at, form_uid, payload FROM submission_payloads),
parsed AS (
  SELECT *, coalesce(json_valid(payload), false) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' AS is_object FROM d
), accepted AS (
  SELECT delivery_id, received_at, form_uid, payload, CAST(json_extract(payload, '$._id') AS BIGINT) AS _id
  FROM parsed WHERE is_object AND json_type(CASE WHEN is_object THEN payload END, '$._id') IN ('BIGINT', 'UBIGINT')
), kept AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY _id ORDER BY received_at DESC, delivery_id DESC) = 1
), keys AS (
  SELECT _id, unnest(json_keys(payload)) AS k, generate_subscripts(json_keys(payload), 1) AS ord, payload FROM kept
), entries AS (
  SELECT _id, CASE WHEN k LIKE 'meta/%' OR k NOT LIKE '%/%' THEN k ELSE regexp_extract(k, '[^/]*$') END AS name,
    (k NOT LIKE 'meta/%' AND k LIKE '%/%') AS grouped, ord, json_extract(payload, '$."' || k || '"') AS v
  FROM keys
), fields AS (
  SELECT _id, name, arg_min(v, (grouped, ord)) AS v FROM entries GROUP BY _id, name
), wide AS (
  SELECT _id,
    max(v) FILTER (WHERE name = '_uuid') AS v_uuid,
    max(v) FILTER (WHERE name = 'meta/rootUuid') AS v_root,
    max(v) FILTER (WHERE name = 'meta/deprecatedID') AS v_dep,
    max(v) FILTER (WHERE name = '_submission_time') AS v_time,
    max(v) FILTER (WHERE name = 'ano_subactividade') AS v_ano,
    max(v) FILTER (WHERE name = 'responsavel_programa') AS v_prog,
    max(v) FILTER (WHERE name = 'subactividade_tipo') AS v_tipo,
    max(v) FILTER (WHERE name = 'financiamento_oe') AS v_oe,
    max(v) FILTER (WHERE name = 'financiamento_prosaude') AS v_prosaude,
    max(v) FILTER (WHERE name = 'financiamento_outro_total') AS v_outro,
    max(v) FILTER (WHERE name = 'calc_custo_total') AS v_custo,
    max(v) FILTER (WHERE name = 'datas_impl') AS v_datas,
    max(v) FILTER (WHERE name = 'geografia_impl') AS v_geo,
    max(v) FILTER (WHERE name = 'financiamento_outro') AS v_fin
  FROM fields GROUP BY _id
), amounts AS (
  SELECT *,
    CASE WHEN json_type(v_oe) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v_oe AS DOUBLE)
         WHEN json_type(v_oe) = 'VARCHAR' AND regexp_full_match(v_oe ->> '$', '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(v_oe ->> '$') AS DOUBLE) END AS a_oe,
    CASE WHEN json_type(v_prosaude) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v_prosaude AS DOUBLE)
         WHEN json_type(v_prosaude) = 'VARCHAR' AND regexp_full_match(v_prosaude ->> '$', '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(v_prosaude ->> '$') AS DOUBLE) END AS a_prosaude,
    CASE WHEN json_type(v_outro) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v_outro AS DOUBLE)
         WHEN json_type(v_outro) = 'VARCHAR' AND regexp_full_match(v_outro ->> '$', '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(v_outro ->> '$') AS DOUBLE) END AS a_outro,
    CASE WHEN json_type(v_custo) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v_custo AS DOUBLE)
         WHEN json_type(v_custo) = 'VARCHAR' AND regexp_full_match(v_custo ->> '$', '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(v_custo ->> '$') AS DOUBLE) END AS a_custo
  FROM wide
)
SELECT k._id, k.delivery_id, k.received_at, k.form_uid,
  a.v_uuid ->> '$' AS uuid,
  regexp_replace(a.v_root ->> '$', '^uuid:', '') AS root_uuid,
  regexp_replace(a.v_dep ->> '$', '^uuid:', '') AS deprecated_uuid,
  TRY_CAST(a.v_time ->> '$' AS TIMESTAMP) AS submission_time,
  a.v_ano ->> '$' AS ano_subactividade, a.v_prog ->> '$' AS responsavel_programa, a.v_tipo ->> '$' AS subactividade_tipo,
  a.a_oe AS financiamento_oe, a.a_prosaude AS financiamento_prosaude, a.a_outro AS financiamento_outro_total, a.a_custo AS calc_custo_total,
  CAST(CASE WHEN json_type(a.v_datas) = 'ARRAY' THEN json_array_length(a.v_datas) ELSE 0 END AS BIGINT) AS n_datas,
  CAST(CASE WHEN json_type(a.v_geo) = 'ARRAY' THEN json_array_length(a.v_geo) ELSE 0 END AS BIGINT) AS n_geo,
  CAST(CASE WHEN json_type(a.v_fin) = 'ARRAY' THEN json_array_length(a.v_fin) ELSE 0 END AS BIGINT) AS n_fin
FROM kept k LEFT JOIN amounts a ON a._id = k._id
