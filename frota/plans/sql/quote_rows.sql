-- Every bronze quote with its keys and typed amounts.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(data_ingestao)) AS data_ingestao,
        try_cast(replace(regexp_replace(valor_seguro, '[^0-9,-]', '', 'g'), ',', '.') AS DOUBLE)
            AS valor_seguro
    ),
    raw_seguros.valor_seguro AS premium_text,
    lower(regexp_replace(modelo, '[^a-zA-Z0-9]', '_', 'g')) AS modelo_slug,
    regexp_replace(modelo_slug, '_+', '_', 'g') AS chave_modelo,
    nullif(upper(translate(trim(regexp_replace(seguradora, '{space}+', ' ', 'g')), {accents})), '')
        AS seguradora_padrao,
    try_cast(replace(regexp_replace(franquia, '[^0-9,-]', '', 'g'), ',', '.') AS DOUBLE)
        AS franquia_valor
FROM raw_seguros
