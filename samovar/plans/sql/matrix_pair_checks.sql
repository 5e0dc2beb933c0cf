-- Per pair: product shape and whether the pair can be multiplied.
WITH sides AS (
    SELECT pair_id,
           max(CASE WHEN side = 'A' THEN n_rows END) AS m,
           max(CASE WHEN side = 'A' THEN n_cols END) AS k,
           max(CASE WHEN side = 'B' THEN n_rows END) AS k2,
           max(CASE WHEN side = 'B' THEN n_cols END) AS n
    FROM matrix_shapes GROUP BY pair_id
), bad AS (
    SELECT s.pair_id,
           max(CASE WHEN e.row_idx < 0 OR e.row_idx >= s.n_rows OR e.col_idx < 0 OR e.col_idx >= s.n_cols
                    THEN 1 ELSE 0 END) AS bad
    FROM matrix_entries e JOIN matrix_shapes s USING (matrix_id)
    GROUP BY s.pair_id
)
SELECT sides.pair_id, m AS n_rows, n AS n_cols,
       CASE WHEN k IS DISTINCT FROM k2 THEN 'inner_mismatch'
            WHEN coalesce(bad.bad, 0) = 1 THEN 'bad_index'
            ELSE 'ok' END AS status
FROM sides LEFT JOIN bad USING (pair_id)
