WITH RECURSIVE owner AS (SELECT _uuid, min(_index) AS o FROM submissions GROUP BY 1),
nodes AS (SELECT s._index, w.o AS parent FROM submissions s LEFT JOIN owner w ON w._uuid = s.meta_deprecated_id),
walk AS (
  SELECT _index AS start, _index AS cur, parent, 0 AS depth, [_index] AS seen, false AS looped FROM nodes
  UNION ALL
  SELECT w.start, n._index, n.parent, w.depth + 1, list_append(w.seen, n._index), list_contains(w.seen, n._index)
  FROM walk w JOIN nodes n ON n._index = w.parent WHERE NOT w.looped
), ends AS (
  SELECT start, max_by(cur, depth) AS root, max(depth) AS depth, bool_or(looped) AS looped FROM walk GROUP BY start
), res AS (
  SELECT e.start AS _index, CASE WHEN NOT e.looped THEN s._uuid END AS first_uuid, CASE WHEN NOT e.looped THEN e.depth END AS depth
  FROM ends e JOIN submissions s ON s._index = e.root
), lat AS (
  SELECT r.first_uuid, max_by(s._index, (s._submission_time, s._id)) AS latest_index
  FROM res r JOIN submissions s ON s._index = r._index WHERE r.first_uuid IS NOT NULL GROUP BY 1
)
SELECT coalesce(r.first_uuid, s._uuid) AS chain_uuid, max_by(s._index, (s._submission_time, s._id)) AS _index,
  max(s._submission_time) AS _submission_time
FROM res r JOIN submissions s ON s._index = r._index
WHERE s._submission_time <= TIMESTAMP '2026-03-31 23:59:59' GROUP BY 1
