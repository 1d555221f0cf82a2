WITH coded AS (
  SELECT s.responsavel_programa, s.accao_estrategica_descricao AS accao, c.codigo_actividade,
    lower(trim(regexp_replace(s.accao_estrategica_descricao, '[\s\pZ]+', ' ', 'g'))) AS accao_norm
  FROM {{activity_codes}} c JOIN submissions s USING (_index) WHERE s.accao_estrategica_descricao IS NOT NULL
), texts AS (
  SELECT responsavel_programa, accao_norm, accao, codigo_actividade, count(*) AS n FROM coded GROUP BY ALL
)
SELECT responsavel_programa, accao_norm, first(accao ORDER BY n DESC, accao) AS accao_sugerida, count(*) AS n_variantes,
  CAST(sum(n) AS BIGINT) AS n_activities, array_to_string(list_sort(list(DISTINCT codigo_actividade)), ', ') AS codigos
FROM texts GROUP BY responsavel_programa, accao_norm HAVING count(*) >= 2
