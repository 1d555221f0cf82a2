WITH alloc AS {{expense_allocation}},
filled AS (SELECT count(CASE WHEN NOT isnan(COLUMNS('^ttd_')) THEN 1 END) FROM alloc),
sums AS (SELECT coalesce(sum(CASE WHEN NOT isnan(COLUMNS('^ttd_')) THEN COLUMNS('^ttd_') END), 0) FROM alloc),
n AS (SELECT * FROM (UNPIVOT filled ON COLUMNS(*) INTO NAME col VALUE n_filled)),
t AS (SELECT * FROM (UNPIVOT sums ON COLUMNS(*) INTO NAME col VALUE total))
SELECT regexp_extract(n.col, '^(.*)_(oe|prosaude|outro)$', 1) AS stem,
  regexp_extract(n.col, '^(.*)_(oe|prosaude|outro)$', 2) AS classe,
  n.n_filled, CAST(t.total AS DOUBLE) AS total
FROM n JOIN t ON t.col = n.col
