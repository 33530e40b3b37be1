-- A year of owning each current vehicle.
SELECT
    chave_join, ano_modelo, combustivel, v.valor_fipe,
    price_year_ago - v.valor_fipe AS depreciation,
    12 * premio_mensal_medio AS annual_premium,
    depreciation + annual_premium AS annual_cost,
    annual_cost / v.valor_fipe * 100 AS cost_pct
FROM current_vehicles v
JOIN price_history USING (chave_join, ano_modelo, combustivel)
WHERE data_referencia = fipe_data_ref
