-- The offers that were re-sent with another premium.
SELECT
    oferta_id,
    count(*) AS deliveries,
    first(valor_seguro ORDER BY data_ingestao, valor_seguro) AS first_premium,
    first(valor_seguro ORDER BY data_ingestao DESC, valor_seguro) AS current_premium,
    (epoch_us(max(data_ingestao)) - epoch_us(min(data_ingestao))) / 86400e6 AS days,
    (current_premium / first_premium - 1) * 100 AS change_pct
FROM quote_rows
WHERE valor_seguro > 0
GROUP BY oferta_id
HAVING first_premium <> current_premium
