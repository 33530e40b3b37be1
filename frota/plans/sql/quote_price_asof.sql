-- Every priced quote with its vehicle's price when the cover starts.
WITH means AS (
    SELECT
        lower(regexp_replace(modelo, '[^a-zA-Z0-9]+', '_', 'g')) AS chave_modelo,
        ano_modelo,
        data_referencia,
        avg(valor_fipe) AS reference_price
    FROM monthly_prices
    GROUP BY ALL
)
SELECT
    oferta_id, q.chave_modelo, q.ano_modelo, vigencia_inicio, valor_seguro, data_referencia,
    reference_price,
    valor_seguro * 12 / reference_price * 100 AS premium_pct
FROM priced_quotes q
ASOF LEFT JOIN means m
    ON m.chave_modelo = q.chave_modelo AND m.ano_modelo = q.ano_modelo
    AND m.data_referencia <= q.vigencia_inicio
