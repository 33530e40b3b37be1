-- Each month's ten greatest price rises and falls. Neighbours within 1e-9 tie.
WITH moves AS (
    SELECT
        *,
        if(change_pct > 0, 'up', 'down') AS direction,
        lag(abs(change_pct)) OVER (
            PARTITION BY data_referencia, direction ORDER BY abs(change_pct) DESC
        ) - abs(change_pct) AS gap
    FROM price_history
    WHERE months_since = 1 AND change_pct <> 0
),
levelled AS (
    SELECT
        *,
        count(*) FILTER (gap > 1e-9) OVER (
            PARTITION BY data_referencia, direction ORDER BY abs(change_pct) DESC
        ) AS level
    FROM moves
)
SELECT
    data_referencia,
    direction,
    row_number() OVER (
        PARTITION BY data_referencia, direction ORDER BY level, chave_join, ano_modelo, combustivel
    )::INT AS place,
    chave_join, ano_modelo, combustivel, valor_fipe, change_pct
FROM levelled
QUALIFY place <= 10
