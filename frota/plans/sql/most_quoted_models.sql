-- The models with at least a thousandth of all quotes.
SELECT chave_modelo, count(*) AS estimated_quotes, sum(count(*)) OVER ()::BIGINT AS total_quotes
FROM quote_rows
WHERE chave_modelo IS NOT NULL
GROUP BY chave_modelo
QUALIFY estimated_quotes * 1000 >= total_quotes
