-- The last delivered version of each offer.
SELECT
    oferta_id, chave_modelo, seguradora_padrao, valor_seguro, franquia_valor, vigencia_inicio,
    vigencia_fim, data_ingestao,
    count(*) OVER (PARTITION BY oferta_id) AS deliveries
FROM quote_rows
QUALIFY row_number() OVER (
    PARTITION BY oferta_id
    ORDER BY data_ingestao DESC, chave_modelo, seguradora_padrao, valor_seguro, franquia_valor,
        vigencia_inicio, vigencia_fim
) = 1
