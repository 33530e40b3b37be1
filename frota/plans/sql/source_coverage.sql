-- Per join key, which sources know it and how its gold rows fare.
WITH priced AS (
    SELECT
        chave_join,
        count(*) AS total,
        count(*) FILTER (risco_bucket <> 'desconhecido') AS rated,
        count(premio_mensal_medio) AS quoted
    FROM vehicle_360
    WHERE chave_join IS NOT NULL
    GROUP BY chave_join
)
SELECT
    chave_join,
    CASE WHEN total IS NULL THEN 'theft_only' WHEN marca IS NULL THEN 'price_only' ELSE 'both' END
        AS presence,
    coalesce(total, 0) AS gold_rows,
    coalesce(rated, 0) AS rated_rows,
    coalesce(quoted, 0) AS quoted_rows
FROM priced
FULL JOIN silver_theft USING (chave_join)
