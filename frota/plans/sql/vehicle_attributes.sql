-- Every vehicle with the attributes of its model and brand: the dimensions without their ids.
SELECT
    chave_join, ano_modelo, combustivel,
    min(min(marca)) OVER model AS marca,
    min(min(modelo)) OVER model AS modelo,
    min(nullif(ano_modelo, 32000)) OVER model AS ano_inicio,
    max(nullif(ano_modelo, 32000)) OVER model AS ano_fim,
    count(*) AS price_months
FROM monthly_prices
GROUP BY chave_join, ano_modelo, combustivel
WINDOW model AS (PARTITION BY chave_join)
