-- The quotes that name a model and ask a premium above zero.
SELECT *
FROM quote_rows
WHERE chave_modelo IS NOT NULL AND valor_seguro > 0
