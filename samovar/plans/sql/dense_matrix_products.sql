-- Every cell of A x B for pairs that pass the checks, zeros included.
WITH sides AS (
    SELECT pair_id,
           max(CASE WHEN side = 'A' THEN n_rows END) AS m,
           max(CASE WHEN side = 'A' THEN n_cols END) AS k,
           max(CASE WHEN side = 'B' THEN n_rows END) AS k2,
           max(CASE WHEN side = 'B' THEN n_cols END) AS n
    FROM matrix_shapes GROUP BY pair_id
), bad AS (
    SELECT s.pair_id
    FROM matrix_entries e JOIN matrix_shapes s USING (matrix_id)
    WHERE e.row_idx < 0 OR e.row_idx >= s.n_rows OR e.col_idx < 0 OR e.col_idx >= s.n_cols
), ok AS (
    SELECT pair_id, m, n FROM sides WHERE k = k2 AND pair_id NOT IN (SELECT pair_id FROM bad)
), cells AS (
    SELECT s.pair_id, s.side, e.row_idx, e.col_idx, e.value
    FROM matrix_entries e JOIN matrix_shapes s USING (matrix_id)
    WHERE e.value IS NOT NULL AND e.value <> 0 AND s.pair_id IN (SELECT pair_id FROM ok)
), products AS (
    SELECT a.pair_id, a.row_idx, b.col_idx, sum(a.value * b.value) AS value
    FROM cells a JOIN cells b ON a.pair_id = b.pair_id AND a.side = 'A' AND b.side = 'B' AND a.col_idx = b.row_idx
    GROUP BY a.pair_id, a.row_idx, b.col_idx
), grid AS (
    SELECT pair_id, r.row_idx, c.col_idx
    FROM ok,
         LATERAL (SELECT unnest(range(0, m)) AS row_idx) r,
         LATERAL (SELECT unnest(range(0, n)) AS col_idx) c
)
SELECT g.pair_id, g.row_idx::BIGINT AS row_idx, g.col_idx::BIGINT AS col_idx, coalesce(p.value, 0)::BIGINT AS value
FROM grid g LEFT JOIN products p USING (pair_id, row_idx, col_idx)
