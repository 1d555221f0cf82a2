WITH children AS {{payload_child_rows}},
delivered AS (
  SELECT i._id, i.ano_subactividade, i.responsavel_programa, i.calc_custo_total,
    p.payload ->> ('$."' || list_filter(json_keys(p.payload), lambda k: regexp_extract(k, '[^/]*$') = 'subactividade_titulo')[1] || '"') AS subactividade_titulo
  FROM {{ingest_submission_payloads}} i JOIN (SELECT DISTINCT ON (delivery_id) * FROM submission_payloads) p USING (delivery_id)
), winners AS {{upsert_plan_state}}
SELECT w.chain_uuid, w.source, w._id, s.responsavel_programa, s.subactividade_titulo, (CASE WHEN isnan(s.calc_custo_total) THEN NULL ELSE s.calc_custo_total END) AS calc_custo_total,
  (SELECT min(subactividade_data_inicio) FROM datas_impl d WHERE d._parent_index = s._index AND subactividade_data_inicio <= subactividade_data_fim) AS inicio,
  (SELECT max(subactividade_data_fim) FROM datas_impl d WHERE d._parent_index = s._index AND subactividade_data_inicio <= subactividade_data_fim) AS fim,
  (SELECT count(*) FROM geografia_impl g WHERE g._parent_index = s._index) AS n_lugares,
  coalesce((SELECT sum((CASE WHEN isnan(financiamento_outro) THEN NULL ELSE financiamento_outro END)) FROM financiamento_outro f WHERE f._parent_index = s._index), 0) AS financiamento_externo
FROM winners w JOIN submissions s ON w.source = 'submissions' AND s._id = w._id WHERE s.ano_subactividade = '2026'
UNION ALL
SELECT w.chain_uuid, w.source, w._id, d.responsavel_programa, d.subactividade_titulo, d.calc_custo_total,
  (SELECT min(data_inicio) FROM children c WHERE c._id = d._id AND data_inicio <= data_fim),
  (SELECT max(data_fim) FROM children c WHERE c._id = d._id AND data_inicio <= data_fim),
  (SELECT count(*) FROM children c WHERE c._id = d._id AND grp = 'geografia_impl'),
  coalesce((SELECT sum(amount) FROM children c WHERE c._id = d._id AND grp = 'financiamento_outro'), 0)
FROM winners w JOIN delivered d ON w.source = 'payloads' AND d._id = w._id WHERE d.ano_subactividade = '2026'
