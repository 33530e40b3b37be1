-- An unbroken monthly price series per vehicle.
WITH calendar AS (
    SELECT
        chave_join, ano_modelo, combustivel,
        unnest(generate_series(min(data_referencia), max(data_referencia), INTERVAL 1 MONTH))::DATE
            AS data_referencia
    FROM monthly_prices
    GROUP BY chave_join, ano_modelo, combustivel
)
SELECT
    c.*,
    valor_fipe,
    date_diff('month', p.data_referencia, c.data_referencia)::INT AS months_stale
FROM calendar c
ASOF JOIN monthly_prices p USING (chave_join, ano_modelo, combustivel, data_referencia)
