-- Insurance statistics per model over all quotes.
SELECT
    chave_modelo,
    count(DISTINCT seguradora_padrao) AS qtd_seguradoras,
    avg(valor_seguro) AS premio_mensal_medio,
    stddev_samp(valor_seguro) AS premio_mensal_dp,
    avg(franquia_valor) AS franquia_media,
    max(data_ingestao) AS seg_ult_extracao
FROM quote_rows
WHERE chave_modelo IS NOT NULL
GROUP BY chave_modelo
