-- The typed quotes, without personal data.
SELECT
    oferta_id, modelo_slug, chave_modelo, seguradora_padrao, valor_seguro, franquia_valor,
    data_ingestao
FROM quote_rows
