-- The median share of value kept over a year, per brand and vehicle age.
SELECT
    marca,
    (year(data_referencia) - ano_modelo)::INT AS age_years,
    count(*) AS observations,
    count(DISTINCT (chave_join, ano_modelo, combustivel)) AS vehicles,
    median(valor_fipe / price_year_ago * 100) AS median_retention_pct
FROM price_history
WHERE price_year_ago IS NOT NULL AND ano_modelo BETWEEN 1900 AND 2100
GROUP BY ALL
