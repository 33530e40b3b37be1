-- The offers in force per insurer, on every day on which an offer starts.
WITH valid AS (
    SELECT *
    FROM current_offers
    WHERE seguradora_padrao IS NOT NULL AND valor_seguro > 0 AND vigencia_inicio <= vigencia_fim
)
SELECT seguradora_padrao, report_day, count(*) AS offers, avg(valor_seguro) AS mean_premium
FROM valid
JOIN (SELECT DISTINCT vigencia_inicio AS report_day FROM valid)
    ON report_day BETWEEN vigencia_inicio AND vigencia_fim
GROUP BY ALL
