-- uses: file_values
SELECT
    entidad, campo,
    CASE
        WHEN bool_and(is_integer) FILTER (valor IS NOT NULL) THEN 'bigint'
        WHEN bool_and(is_number) FILTER (valor IS NOT NULL) THEN 'double'
        WHEN bool_and(is_date) FILTER (valor IS NOT NULL) THEN 'date'
        ELSE 'string'
    END AS tipo,
    count(valor) AS valores,
    count(DISTINCT file_path) AS archivos,
    min(modified_at) AS primera_vez
FROM file_values
WHERE campo IS NOT NULL
GROUP BY entidad, campo
