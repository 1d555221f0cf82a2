WITH objects AS (
  SELECT DISTINCT ON (delivery_id) delivery_id, form_uid, received_at, payload FROM submission_payloads
  WHERE json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
), totals AS (
  SELECT form_uid, count(*) AS total FROM objects GROUP BY form_uid
), keys AS (
  SELECT form_uid, received_at, payload, unnest(json_keys(payload)) AS campo FROM objects
), kinds AS (
  SELECT form_uid, received_at, campo, json_type(json_extract(payload, '$."' || campo || '"')) AS kind FROM keys
), known AS (
  SELECT column_name AS name FROM (DESCRIBE submissions) UNION SELECT unnest(['datas_impl', 'geografia_impl', 'financiamento_outro'])
)
SELECT k.form_uid, campo, count(*) AS n_entregas, any_value(total) - count(*) AS n_sem, count(*) FILTER (kind = 'VARCHAR') AS n_texto,
  count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS n_numero, count(*) FILTER (kind = 'ARRAY') AS n_lista, count(*) FILTER (kind = 'NULL') AS n_nulo,
  min(received_at) AS primeira, max(received_at) AS ultima,
  campo LIKE 'meta/%' OR regexp_extract(campo, '[^/]*$') IN (SELECT name FROM known) AS conhecido
FROM kinds k JOIN totals t ON t.form_uid IS NOT DISTINCT FROM k.form_uid GROUP BY k.form_uid, campo
