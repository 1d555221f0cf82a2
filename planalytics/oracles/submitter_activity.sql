SELECT _submitted_by, count(*) AS n_versions, count(meta_deprecated_id) AS n_edits,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)) AS n_current,
  min(_submission_time) AS first_time, max(_submission_time) AS last_time
FROM submissions s GROUP BY 1
