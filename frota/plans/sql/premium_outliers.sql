-- The offers over three robust deviations from the median log premium of their model and year.
WITH offers AS (
    SELECT * FROM quote_rows
    QUALIFY row_number() OVER (
        PARTITION BY oferta_id ORDER BY data_ingestao DESC, chave_modelo, ano_modelo, valor_seguro
    ) = 1
),
centred AS (
    SELECT
        oferta_id, chave_modelo, ano_modelo, valor_seguro,
        exp(median(ln(valor_seguro)) OVER (PARTITION BY chave_modelo, ano_modelo)) AS usual_premium
    FROM offers
    WHERE chave_modelo IS NOT NULL AND ano_modelo IS NOT NULL AND valor_seguro > 0
)
SELECT
    *,
    ln(valor_seguro / usual_premium) / greatest(
        1.4826 * median(abs(ln(valor_seguro / usual_premium))) OVER peers, 0.01
    ) AS z_score
FROM centred
WINDOW peers AS (PARTITION BY chave_modelo, ano_modelo)
QUALIFY count(*) OVER peers >= 20 AND abs(z_score) > 3
