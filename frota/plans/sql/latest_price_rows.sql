-- The priced rows of the latest month that any row names.
SELECT
    regexp_replace(lower(unaccented_name), '[^a-z0-9]+', '_', 'g') AS chave_join,
    data_referencia, marca, modelo, ano AS ano_modelo, combustivel, valor_float AS valor_fipe
FROM price_rows
WHERE data_referencia = (SELECT max(data_referencia) FROM price_rows) AND valor_float IS NOT NULL
