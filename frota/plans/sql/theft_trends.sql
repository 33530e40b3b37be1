-- A least-squares line through each model's theft indices.
WITH points AS (
    SELECT chave_join, indice_roubo_pct AS y, epoch(data_extracao) / (365.25 * 86400) AS x
    FROM theft_history
    WHERE indice_roubo_pct BETWEEN 0 AND 100
)
SELECT
    chave_join,
    count(*) AS observations,
    avg(y) AS mean_index,
    regr_slope(y, x) AS points_per_year,
    CASE
        WHEN min(y) = max(y) THEN 'stable'
        WHEN regr_r2(y, x) * (observations - 2) <= 4 * (1 - regr_r2(y, x)) THEN 'stable'
        WHEN points_per_year > 0 THEN 'rising'
        ELSE 'falling'
    END AS trend
FROM points
GROUP BY chave_join
HAVING observations >= 6
