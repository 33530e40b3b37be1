-- The last loaded usable price of each vehicle in every month.
WITH tidy AS (
    SELECT * REPLACE (
        upper(regexp_replace(marca, '^{space}+|{space}+$', '', 'g')) AS marca,
        regexp_replace(modelo, '^{space}+|{space}+$', '', 'g') AS modelo
    )
    FROM price_rows
)
SELECT
    regexp_replace(lower(translate(marca || ' ' || modelo, {accents})), '[^a-z0-9]+', '_', 'g')
        AS chave_join,
    ano AS ano_modelo, combustivel, data_referencia, valor_float AS valor_fipe, marca, modelo,
    data_ingestao
FROM tidy
WHERE marca <> '' AND modelo <> '' AND ano IS NOT NULL AND combustivel IS NOT NULL
    AND data_referencia IS NOT NULL AND valor_float > 0
QUALIFY row_number() OVER (
    PARTITION BY chave_join, ano, combustivel, data_referencia
    ORDER BY data_ingestao DESC, valor_float, marca, modelo
) = 1
