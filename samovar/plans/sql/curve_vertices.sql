-- Extremum of each parsable quadratic "a b c"; NULL coordinates for a line.
WITH curves AS (
    SELECT pair_id, 'f' AS curve, f AS q FROM quadratic_pairs
    UNION ALL
    SELECT pair_id, 'g', g FROM quadratic_pairs
), parsed AS (
    SELECT pair_id, curve,
           regexp_extract(trim_q, '^([+-]?[0-9]+(?:[.][0-9]+)?)[\s\pZ\x0b\x1c-\x1f\x85]+([+-]?[0-9]+(?:[.][0-9]+)?)[\s\pZ\x0b\x1c-\x1f\x85]+([+-]?[0-9]+(?:[.][0-9]+)?)$', ['a', 'b', 'c']) AS p
    FROM (
        SELECT pair_id, curve,
               regexp_replace(q, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g') AS trim_q
        FROM curves
    )
    WHERE regexp_full_match(trim_q, '[+-]?[0-9]+(?:[.][0-9]+)?[\s\pZ\x0b\x1c-\x1f\x85]+[+-]?[0-9]+(?:[.][0-9]+)?[\s\pZ\x0b\x1c-\x1f\x85]+[+-]?[0-9]+(?:[.][0-9]+)?')
), numbers AS (
    SELECT pair_id, curve, CAST(p.a AS DOUBLE) AS a, CAST(p.b AS DOUBLE) AS b, CAST(p.c AS DOUBLE) AS c FROM parsed
)
SELECT pair_id, curve,
       CASE WHEN a <> 0 THEN -b / (2 * a) END AS vertex_x,
       CASE WHEN a <> 0 THEN c - b * b / (4 * a) END AS vertex_y
FROM numbers
