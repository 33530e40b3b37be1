-- How the insurance cost ratio follows the theft index, per brand and overall.
WITH points AS (
    SELECT marca, indice_roubo_pct AS x, premio_anual_vs_valor_pct AS y
    FROM current_vehicles
    WHERE x IS NOT NULL AND y IS NOT NULL
),
lines AS (
    SELECT
        marca,
        count(*) AS vehicles,
        CASE WHEN vehicles >= 3 AND min(x) < max(x) AND min(y) < max(y)
            THEN [corr(y, x), regr_slope(y, x), regr_intercept(y, x)]
        END AS line
    FROM points
    GROUP BY ROLLUP (marca)
)
SELECT marca, vehicles, line[1] AS correlation, line[2] AS slope, line[3] AS intercept
FROM lines
