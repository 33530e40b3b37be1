-- The current version of each offer, with the one vehicle that fits it, if there is just one.
WITH fitting AS (
    SELECT
        lower(regexp_replace(modelo, '[^a-zA-Z0-9]+', '_', 'g')) AS chave_modelo,
        ano_modelo,
        list(sha256(concat_ws('|', 'id_veiculo', chave_join, ano_modelo, combustivel))[:32]) AS ids
    FROM current_vehicles
    GROUP BY ALL
)
SELECT
    oferta_id, chave_modelo, seguradora_padrao, valor_seguro, franquia_valor, vigencia_inicio,
    vigencia_fim, ano_modelo,
    nullif(upper(regexp_replace(uf, '^{space}+|{space}+$', '', 'g')), '') AS uf_padrao,
    classe_bonus,
    CASE WHEN len(ids) = 1 THEN ids[1] END AS id_veiculo,
    coalesce(len(ids), 0) AS vehicles
FROM quote_rows
LEFT JOIN fitting USING (chave_modelo, ano_modelo)
QUALIFY row_number() OVER (
    PARTITION BY oferta_id
    ORDER BY data_ingestao DESC, chave_modelo, seguradora_padrao, valor_seguro, franquia_valor,
        vigencia_inicio, vigencia_fim, ano_modelo, uf_padrao, classe_bonus
) = 1
