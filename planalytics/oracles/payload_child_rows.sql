WITH d AS (SELECT DISTINCT ON (delivery_id) delivery_id, received_at, form_uid, payload FROM submission_payloads),
parsed AS (
  SELECT *, coalesce(json_valid(payload), false) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' AS is_object FROM d
), accepted AS (
  SELECT delivery_id, received_at, payload, CAST(json_extract(payload, '$._id') AS BIGINT) AS _id
  FROM parsed WHERE is_object AND json_type(CASE WHEN is_object THEN payload END, '$._id') IN ('BIGINT', 'UBIGINT')
), kept AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY _id ORDER BY received_at DESC, delivery_id DESC) = 1
), keys AS (
  SELECT _id, unnest(json_keys(payload)) AS k, generate_subscripts(json_keys(payload), 1) AS ord, payload FROM kept
), entries AS (
  SELECT _id, CASE WHEN k LIKE 'meta/%' OR k NOT LIKE '%/%' THEN k ELSE regexp_extract(k, '[^/]*$') END AS name,
    (k NOT LIKE 'meta/%' AND k LIKE '%/%') AS grouped, ord, json_extract(payload, '$."' || k || '"') AS v
  FROM keys
), arrays AS (
  SELECT _id, name AS grp, arg_min(v, (grouped, ord)) AS arr FROM entries
  WHERE name IN ('datas_impl', 'geografia_impl', 'financiamento_outro') GROUP BY _id, name
), elems AS (
  SELECT _id, grp, CAST(i AS INTEGER) AS position, json_extract(arr, '$[' || i || ']') AS e
  FROM arrays, range(CASE WHEN json_type(arr) = 'ARRAY' THEN CAST(json_array_length(arr) AS BIGINT) ELSE 0 END) AS r(i)
), vals AS (
  SELECT _id, grp, position, CASE WHEN json_type(e) = 'OBJECT' THEN e END AS o FROM elems
)
SELECT _id, grp, position,
  CASE WHEN grp = 'datas_impl' AND regexp_full_match(o ->> '$.subactividade_data_inicio', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(o ->> '$.subactividade_data_inicio' AS DATE) END AS data_inicio,
  CASE WHEN grp = 'datas_impl' AND regexp_full_match(o ->> '$.subactividade_data_fim', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(o ->> '$.subactividade_data_fim' AS DATE) END AS data_fim,
  CASE WHEN grp = 'geografia_impl' THEN o ->> '$.geo_nome_geo_label' END AS place,
  CASE WHEN grp = 'geografia_impl' THEN
    CASE WHEN json_type(o, '$.meta_geo') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.meta_geo') AS DOUBLE)
         WHEN json_type(o, '$.meta_geo') = 'VARCHAR' AND regexp_full_match(o ->> '$.meta_geo', '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
         THEN CAST(trim(o ->> '$.meta_geo') AS DOUBLE) END END AS target,
  CASE WHEN grp = 'financiamento_outro' THEN o ->> '$.financiamento_outro_especificacao' END AS especificacao,
  CASE WHEN grp = 'financiamento_outro' THEN o ->> '$.financiamento_outro_especificacao_' END AS especificacao_livre,
  CASE WHEN grp = 'financiamento_outro' THEN
    CASE WHEN json_type(o, '$.financiamento_outro') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.financiamento_outro') AS DOUBLE)
         WHEN json_type(o, '$.financiamento_outro') = 'VARCHAR' AND regexp_full_match(o ->> '$.financiamento_outro', '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
         THEN CAST(trim(o ->> '$.financiamento_outro') AS DOUBLE) END END AS amount
FROM vals
