-- Every bronze price row with its typed values and keys.
SELECT
    *,
    CASE WHEN ano_referencia > 0 THEN make_date(ano_referencia, mes_referencia, 1) END
        AS data_referencia
FROM (
    SELECT
        * REPLACE (make_timestamp(epoch_us(data_ingestao)) AS data_ingestao),
        lower(regexp_replace(modelo, '[^a-zA-Z0-9]', '_', 'g')) AS modelo_slug,
        regexp_replace(modelo_slug, '_+', '_', 'g') AS chave_modelo,
        translate(marca || ' ' || modelo, {accents}) AS unaccented_name,
        try_cast(replace(regexp_replace(valor, '[^0-9,]', '', 'g'), ',', '.') AS DOUBLE)
            AS valor_float,
        nullif(regexp_extract(data_consulta, '\pL+'), '') AS mes_extenso,
        try_cast(regexp_extract(data_consulta, '[0-9]{4}') AS BIGINT) AS ano_referencia,
        list_position(
            ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto',
             'setembro', 'outubro', 'novembro', 'dezembro'],
            lower(mes_extenso)
        )::BIGINT AS mes_referencia
    FROM raw_fipe
)
