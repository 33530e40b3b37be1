-- The current vehicles that none of their year and fuel beats on price, risk and premium together.
WITH rated AS (
    SELECT
        chave_join, ano_modelo, combustivel, valor_fipe,
        coalesce(indice_roubo_pct, sinistro_rate_pct) AS theft_risk, premio_mensal_medio,
        round(valor_fipe, 6) AS x, round(theft_risk, 6) AS y, round(premio_mensal_medio, 6) AS z
    FROM current_vehicles
    WHERE theft_risk >= 0 AND premio_mensal_medio > 0
),
duels AS (
    SELECT
        a.* EXCLUDE (x, y, z),
        a.x < b.x OR a.y < b.y OR a.z < b.z AS is_lower,
        a.x > b.x OR a.y > b.y OR a.z > b.z AS is_higher
    FROM rated a JOIN rated b USING (ano_modelo, combustivel)
)
SELECT
    * EXCLUDE (is_lower, is_higher),
    count(*) - 1 AS competitors,
    count(*) FILTER (is_lower AND NOT is_higher) AS beaten
FROM duels
GROUP BY ALL
HAVING NOT bool_or(is_higher AND NOT is_lower)
