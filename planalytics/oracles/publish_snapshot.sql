WITH cur AS (
  SELECT * FROM submissions s
  WHERE NOT EXISTS (SELECT 1 FROM submissions d WHERE d.meta_deprecated_id = s._uuid)
), plan AS (SELECT * FROM cur WHERE ano_subactividade = '2026'),
april AS (
  SELECT d._index FROM datas_impl d JOIN cur c ON c._index = d._parent_index
  WHERE d.subactividade_data_inicio IS NOT NULL AND d.subactividade_data_fim IS NOT NULL
    AND d.subactividade_data_inicio <= DATE '2026-04-30' AND d.subactividade_data_fim >= DATE '2026-04-01'
)
SELECT 'annual_plan' AS table_name, '2026-03-05' AS snapshot, count(*) AS rows FROM plan
UNION ALL SELECT 'training_plan', '2026-03-05', count(*) FROM plan WHERE subactividade_tipo = 'formacao_capacitacao'
UNION ALL SELECT 'expense_table', '2026-03-05', count(*) FROM plan
UNION ALL SELECT 'monthly_plan', '2026-03', count(*) FROM april
