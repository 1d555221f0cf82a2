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
  SELECT e.start AS _index, coalesce(CASE WHEN NOT e.looped THEN r._uuid END, s._uuid) AS chain_uuid
  FROM ends e JOIN submissions r ON r._index = e.root JOIN submissions s ON s._index = e.start
), moments AS (
  SELECT 1 AS t, TIMESTAMP '2026-01-31 23:59:59' AS at UNION ALL SELECT 2, TIMESTAMP '2026-06-30 23:59:59'
), at_moment AS (
  SELECT m.t, k.chain_uuid, max_by(s._index, (s._submission_time, s._id)) AS _index
  FROM keyed k JOIN submissions s ON s._index = k._index JOIN moments m ON s._submission_time <= m.at
  GROUP BY m.t, k.chain_uuid
), plan AS (
  SELECT a.t, a.chain_uuid, s._index, s.responsavel_programa AS prog, s.accao_estrategica_descricao AS act
  FROM at_moment a JOIN submissions s ON s._index = a._index WHERE s.ano_subactividade = '2026'
), lab AS (SELECT code, min(label) AS label FROM choices WHERE field = 'responsavel_programa' GROUP BY code),
ranks AS (
  SELECT t, prog, act, dense_rank() OVER (PARTITION BY t, prog ORDER BY act COLLATE "C") AS r
  FROM (SELECT DISTINCT t, prog, act FROM plan WHERE act IS NOT NULL) x
), coded AS (
  SELECT p.t, p.chain_uuid,
    'PLAN-' || coalesce(l.label, p.prog, 'NA') || '-A' || coalesce(CAST(r.r AS VARCHAR), 'NA') || '.' ||
    CAST(row_number() OVER (PARTITION BY p.t, p.prog, p.act ORDER BY p._index) AS VARCHAR) AS code
  FROM plan p LEFT JOIN lab l ON l.code = p.prog
  LEFT JOIN ranks r ON r.t = p.t AND r.prog IS NOT DISTINCT FROM p.prog AND r.act = p.act
)
SELECT coalesce(a.chain_uuid, b.chain_uuid) AS chain_uuid, a.code AS code_t1, b.code AS code_t2
FROM (SELECT * FROM coded WHERE t = 1) a FULL JOIN (SELECT * FROM coded WHERE t = 2) b ON a.chain_uuid = b.chain_uuid
WHERE a.code IS DISTINCT FROM b.code
