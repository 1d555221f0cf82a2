WITH d AS (SELECT DISTINCT ON (delivery_id) delivery_id, received_at, payload FROM submission_payloads),
parsed AS (
  SELECT *, coalesce(json_valid(payload), false) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' AS is_object FROM d
), checked AS (
  SELECT *, is_object AND coalesce(json_type(CASE WHEN is_object THEN payload END, '$._id') IN ('BIGINT', 'UBIGINT'), false) AS accepted FROM parsed
), keys AS (
  SELECT delivery_id, unnest(json_keys(payload)) AS k, generate_subscripts(json_keys(payload), 1) AS ord, payload FROM checked WHERE accepted
), times AS (
  SELECT delivery_id, TRY_CAST(arg_min(json_extract(payload, '$."' || k || '"'), (k LIKE '%/%', ord)) ->> '$' AS TIMESTAMP) AS submission_time
  FROM keys WHERE k = '_submission_time' OR (k NOT LIKE 'meta/%' AND k LIKE '%/\_submission\_time' ESCAPE '\')
  GROUP BY delivery_id
)
SELECT CAST(j.received_at AS DATE) AS day, count(*) AS n_deliveries,
  count(*) FILTER (WHERE NOT j.accepted) AS n_rejected,
  count(*) FILTER (WHERE j.accepted AND t.submission_time IS NOT NULL
                   AND epoch_us(j.received_at) - epoch_us(t.submission_time) > 168 * 3600000000) AS n_late
FROM checked j LEFT JOIN times t ON t.delivery_id = j.delivery_id
GROUP BY 1
