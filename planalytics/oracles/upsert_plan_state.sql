WITH RECURSIVE owner AS (SELECT _uuid, min(_index) AS o FROM submissions GROUP BY 1),
nodes AS (SELECT s._index, w.o AS parent FROM submissions s LEFT JOIN owner w ON w._uuid = s.meta_deprecated_id),
walk AS (
  SELECT _index AS start, _index AS cur, parent, 0 AS depth, [_index] AS seen, false AS looped FROM nodes
  UNION ALL
  SELECT w.start, n._index, n.parent, w.depth + 1, list_append(w.seen, n._index), list_contains(w.seen, n._index)
  FROM walk w JOIN nodes n ON n._index = w.parent WHERE NOT w.looped
), ends AS (
  SELECT start, max_by(cur, depth) AS root, bool_or(looped) AS looped FROM walk GROUP BY start
), keyed AS (
  SELECT e.start AS _index, s._uuid, coalesce(CASE WHEN NOT e.looped THEN r._uuid END, s._uuid) AS chain_uuid
  FROM ends e JOIN submissions r ON r._index = e.root JOIN submissions s ON s._index = e.start
), by_uuid AS (
  SELECT _uuid, arg_min(chain_uuid, _index) AS chain_uuid FROM keyed GROUP BY _uuid
), ingested AS {{ingest_submission_payloads}},
versions AS (
  SELECT k.chain_uuid, s._id, s._uuid AS uuid, s._submission_time AS submission_time, 'submissions' AS source
  FROM keyed k JOIN submissions s ON s._index = k._index
  UNION ALL
  SELECT coalesce(b.chain_uuid, i.root_uuid, i.uuid), i._id, i.uuid, i.submission_time, 'payloads'
  FROM ingested i LEFT JOIN by_uuid b ON b._uuid = i.deprecated_uuid
)
SELECT chain_uuid, _id, uuid, submission_time, source FROM versions
QUALIFY row_number() OVER (PARTITION BY chain_uuid ORDER BY submission_time DESC NULLS LAST, _id DESC) = 1
