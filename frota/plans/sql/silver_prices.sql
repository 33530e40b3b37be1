-- The typed price history.
SELECT
    marca, modelo, modelo_slug, ano AS ano_modelo, combustivel AS tipo_combustivel, valor_float,
    mes_extenso, ano_referencia, mes_referencia, data_referencia, origem_arquivo, data_ingestao
FROM price_rows
