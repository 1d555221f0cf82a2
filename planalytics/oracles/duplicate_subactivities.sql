WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026')
, k AS (
  SELECT _index, responsavel_programa, lower(trim(regexp_replace(subactividade_titulo, '\s+', ' ', 'g'))) AS titulo_norm FROM plan WHERE subactividade_titulo IS NOT NULL
), g AS (
  SELECT *, count(*) OVER w AS group_size, min(_index) OVER w AS first_index FROM k
  WINDOW w AS (PARTITION BY responsavel_programa, titulo_norm)
)
SELECT _index, responsavel_programa, titulo_norm, group_size, first_index FROM g WHERE group_size >= 2
