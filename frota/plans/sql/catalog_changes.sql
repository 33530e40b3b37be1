-- The vehicles added, removed or repriced between the two latest months.
WITH aged AS (
    SELECT *, dense_rank() OVER (ORDER BY data_referencia DESC) AS age FROM monthly_prices
)
SELECT
    chave_join, ano_modelo, combustivel,
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'repriced' END
        AS change_kind,
    o.valor_fipe AS old_price,
    n.valor_fipe AS new_price
FROM (SELECT * FROM aged WHERE age = 2) o
FULL JOIN (SELECT * FROM aged WHERE age = 1) n USING (chave_join, ano_modelo, combustivel)
WHERE old_price IS DISTINCT FROM new_price
