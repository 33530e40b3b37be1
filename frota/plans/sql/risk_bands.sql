-- Each risk band with its rank and the range of percentages that it covers.
SELECT *
FROM (
    VALUES
        (1, 'muito baixo', '-inf'::DOUBLE, 1),
        (2, 'baixo', 1, 2),
        (3, 'médio', 2, 4),
        (4, 'alto', 4, 8),
        (5, 'muito alto', 8, 'inf'::DOUBLE)
) AS bands (band_rank, band, low, high)
