-- The gold columns, both for every priced row of the latest month and once per vehicle.
WITH vehicles AS (
    SELECT *, 'row' AS grain FROM latest_price_rows
    UNION ALL BY NAME
    SELECT *, 'vehicle' AS grain FROM monthly_prices
    WHERE data_referencia = (SELECT max(data_referencia) FROM monthly_prices)
)
SELECT
    grain, v.chave_join, data_referencia AS fipe_data_ref, v.marca, v.modelo, ano_modelo,
    combustivel, valor_fipe, indice_roubo_pct, sinistro_rate_pct, veiculos_expostos, sinistros,
    data_extracao AS susep_data_extracao, s.* EXCLUDE (chave_modelo),
    premio_mensal_medio * 12 / nullif(valor_fipe, 0) * 100 AS premio_anual_vs_valor_pct,
    coalesce(band, 'desconhecido') AS risco_bucket
FROM vehicles v
LEFT JOIN silver_theft t ON t.chave_join = v.chave_join
LEFT JOIN insurance_stats s
    ON s.chave_modelo = lower(regexp_replace(v.modelo, '[^a-zA-Z0-9]+', '_', 'g'))
LEFT JOIN risk_bands
    ON coalesce(indice_roubo_pct, sinistro_rate_pct) >= low
    AND coalesce(indice_roubo_pct, sinistro_rate_pct) < high
