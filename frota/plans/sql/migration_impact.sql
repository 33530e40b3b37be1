-- The rows of both gold tables by their legacy and their new risk band; repeats pair off in turn.
WITH numbered AS (
    SELECT
        side, risco_bucket, premio_mensal_medio,
        (fipe_data_ref, marca, modelo, ano_modelo, combustivel, valor_fipe) AS vehicle,
        row_number() OVER (PARTITION BY side, vehicle) AS repeat
    FROM (
        SELECT 'old' AS side, * FROM vehicle_360_as_written
        UNION ALL BY NAME
        SELECT 'new' AS side, * FROM vehicle_360
    )
)
SELECT
    l.risco_bucket AS legacy_bucket,
    g.risco_bucket AS new_bucket,
    count(*) AS row_count,
    count(*) FILTER (
        (l.premio_mensal_medio IS NULL) <> (g.premio_mensal_medio IS NULL)
        OR abs(l.premio_mensal_medio - g.premio_mensal_medio) >= 0.01
    ) AS changed_premiums
FROM (SELECT * FROM numbered WHERE side = 'old') l
FULL JOIN (SELECT * FROM numbered WHERE side = 'new') g
    ON l.vehicle IS NOT DISTINCT FROM g.vehicle AND l.repeat = g.repeat
GROUP BY ALL
