-- Each state's premium level for the models quoted there.
SELECT
    nullif(upper(regexp_replace(uf, '^{space}+|{space}+$', '', 'g')), '') AS uf,
    count(*) AS quotes,
    count(DISTINCT chave_modelo) AS models,
    avg(valor_seguro) AS mean_premium,
    sum(valor_seguro) / sum(expected) AS premium_level
FROM (SELECT *, avg(valor_seguro) OVER (PARTITION BY chave_modelo) AS expected FROM priced_quotes)
GROUP BY 1
