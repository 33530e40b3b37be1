-- The latest theft figures of each key.
SELECT *
FROM theft_observations
QUALIFY data_extracao = max(data_extracao) OVER (PARTITION BY chave_join)
