-- Every pair of price keys whose trigram sets have a Jaccard similarity of at least 0.8.
WITH trigrams AS (
    SELECT DISTINCT chave_join, substr(chave_join, place, 3) AS trigram
    FROM (
        SELECT chave_join, unnest(range(1, length(chave_join) - 1)) AS place
        FROM (SELECT DISTINCT chave_join FROM monthly_prices)
    )
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY chave_join) AS size FROM trigrams
)
SELECT
    a.chave_join AS chave_a,
    b.chave_join AS chave_b,
    count(*) / (min(a.size) + min(b.size) - count(*)) AS jaccard
FROM sized a
JOIN sized b ON a.trigram = b.trigram AND a.chave_join < b.chave_join
GROUP BY ALL
HAVING jaccard >= 0.8::DOUBLE
