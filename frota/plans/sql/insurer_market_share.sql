-- Each insurer's monthly share of the offers and their premiums.
WITH shares AS (
    SELECT
        date_trunc('month', vigencia_inicio)::DATE AS offer_month,
        seguradora_padrao,
        count(*) AS offers,
        100 * count(*) / sum(count(*)) OVER market AS offer_share_pct,
        100 * sum(valor_seguro) / sum(sum(valor_seguro)) OVER market AS premium_share_pct
    FROM current_offers
    WHERE seguradora_padrao IS NOT NULL AND valor_seguro > 0 AND vigencia_inicio IS NOT NULL
    GROUP BY offer_month, seguradora_padrao
    WINDOW market AS (PARTITION BY offer_month)
)
SELECT *, sum(premium_share_pct ** 2) OVER (PARTITION BY offer_month) AS concentration
FROM shares
