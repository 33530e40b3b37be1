-- Monthly prices far from their vehicle's median.
SELECT
    chave_join, ano_modelo, combustivel, data_referencia, valor_fipe,
    median(valor_fipe) OVER vehicle AS median_price,
    valor_fipe / median_price AS price_ratio,
    if(price_ratio > 4, 'high', 'low') AS direction
FROM monthly_prices
WINDOW vehicle AS (PARTITION BY chave_join, ano_modelo, combustivel)
QUALIFY count(*) OVER vehicle >= 5 AND price_ratio NOT BETWEEN 0.25 AND 4
