WITH f AS (
  SELECT uid, position FROM form_catalogue WHERE name = 'Planificação Anual de Actividades' ORDER BY position LIMIT 1
)
SELECT s._index, s.form_uid, f.position FROM submissions s JOIN f ON s.form_uid = f.uid
