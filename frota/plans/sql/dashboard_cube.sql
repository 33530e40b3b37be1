-- The dashboard's measures by brand, fuel and risk band, with all subtotals.
SELECT
    grouping(marca, combustivel, risco_bucket)::INT AS total_level,
    marca, combustivel, risco_bucket,
    count(*) AS row_count,
    count(DISTINCT chave_join) AS models,
    avg(valor_fipe) AS mean_price,
    min(valor_fipe) AS min_price,
    max(valor_fipe) AS max_price,
    avg(premio_anual_vs_valor_pct) AS mean_premium_pct
FROM vehicle_360
GROUP BY CUBE (marca, combustivel, risco_bucket)
HAVING row_count > 0
