WITH d AS (SELECT DISTINCT ON (delivery_id) delivery_id, received_at, form_uid, payload FROM submission_payloads),
parsed AS (
  SELECT *, coalesce(json_valid(payload), false) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' AS is_object FROM d
)
SELECT delivery_id, received_at, form_uid, CASE WHEN NOT is_object THEN 'unparseable' ELSE 'missing_id' END AS reason
FROM parsed
WHERE NOT is_object OR coalesce(json_type(CASE WHEN is_object THEN payload END, '$._id') NOT IN ('BIGINT', 'UBIGINT'), true)
