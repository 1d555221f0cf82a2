SELECT _index, _parent_index, CAST(d AS DATE) AS day
FROM datas_impl, LATERAL unnest(generate_series(subactividade_data_inicio::TIMESTAMP, subactividade_data_fim::TIMESTAMP, INTERVAL 1 DAY)) t(d)
WHERE subactividade_data_inicio IS NOT NULL AND subactividade_data_fim IS NOT NULL AND subactividade_data_inicio <= subactividade_data_fim
