-- Models ranked by theft index, overall and within their brand.
WITH brands AS (
    SELECT marca, sum(sinistros) / sum(veiculos_expostos) * 100 AS brand_rate_pct
    FROM silver_theft
    WHERE sinistros IS NOT NULL AND veiculos_expostos > 0
    GROUP BY marca
)
SELECT
    chave_join, marca, indice_roubo_pct,
    rank() OVER (ORDER BY indice_roubo_pct DESC) AS overall_rank,
    rank() OVER (PARTITION BY marca ORDER BY indice_roubo_pct DESC) AS brand_rank,
    brand_rate_pct
FROM silver_theft
LEFT JOIN brands USING (marca)
WHERE indice_roubo_pct IS NOT NULL
