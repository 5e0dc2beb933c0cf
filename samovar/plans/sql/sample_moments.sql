-- Population skewness and excess kurtosis per series from explicit central moments.
WITH stats AS (
    SELECT series_id, count(x) AS n, avg(x) AS mean FROM sample_values GROUP BY series_id
), moments AS (
    SELECT s.series_id, s.n,
           avg(power(v.x - s.mean, 2)) AS m2,
           avg(power(v.x - s.mean, 3)) AS m3,
           avg(power(v.x - s.mean, 4)) AS m4
    FROM sample_values v JOIN stats s USING (series_id)
    WHERE v.x IS NOT NULL
    GROUP BY s.series_id, s.n
)
SELECT st.series_id, st.n::BIGINT AS n,
       CASE WHEN m.m2 > 0 THEN round_even(m.m3 / power(m.m2, 1.5), 2) + 0.0 END AS skewness,
       CASE WHEN m.m2 > 0 THEN round_even(m.m4 / (m.m2 * m.m2) - 3, 2) + 0.0 END AS kurtosis
FROM stats st LEFT JOIN moments m USING (series_id)
