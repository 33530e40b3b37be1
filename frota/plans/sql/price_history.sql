-- Every monthly price beside the previous one and that of a year before.
WITH compared AS (
    SELECT
        *,
        lag(valor_fipe) OVER series AS previous_price,
        date_diff('month', lag(data_referencia) OVER series, data_referencia)::INT AS months_since
    FROM monthly_prices
    WINDOW series AS (PARTITION BY chave_join, ano_modelo, combustivel ORDER BY data_referencia)
)
SELECT
    p.chave_join, p.ano_modelo, p.combustivel, p.data_referencia, p.marca, p.valor_fipe,
    previous_price, months_since,
    (p.valor_fipe - previous_price) / previous_price * 100 AS change_pct,
    y.valor_fipe AS price_year_ago,
    (p.valor_fipe - y.valor_fipe) / y.valor_fipe * 100 AS year_change_pct
FROM compared p
LEFT JOIN monthly_prices y
    ON y.chave_join = p.chave_join AND y.ano_modelo = p.ano_modelo AND y.combustivel = p.combustivel
    AND y.data_referencia + INTERVAL 12 MONTH = p.data_referencia
