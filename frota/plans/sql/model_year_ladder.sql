-- Each current model year against the next newer one and the brand-new vehicle.
SELECT
    chave_join, ano_modelo, combustivel, valor_fipe,
    lead(ano_modelo) OVER ladder AS newer_year,
    (1 - valor_fipe / lead(valor_fipe) OVER ladder) * 100 AS saving_pct,
    100 * valor_fipe / max(valor_fipe) FILTER (ano_modelo = 32000)
        OVER (PARTITION BY chave_join, combustivel) AS share_of_new_pct
FROM current_vehicles
WHERE ano_modelo BETWEEN 1900 AND 2100 OR ano_modelo = 32000
WINDOW ladder AS (PARTITION BY chave_join, combustivel ORDER BY ano_modelo)
