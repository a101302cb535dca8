-- uses: file_values
WITH
dated AS (
    SELECT *, if(modified_at < TIMESTAMPTZ '2025-03-01 00:00:00+00', 1, 2) AS run
    FROM file_values
    WHERE campo IS NOT NULL
),
types AS (
    SELECT
        entidad, campo, run AS actualizacion,
        CASE
            WHEN bool_and(is_integer) FILTER (valor IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_number) FILTER (valor IS NOT NULL) THEN 'double'
            WHEN bool_and(is_date) FILTER (valor IS NOT NULL) THEN 'date'
            ELSE 'string'
        END AS tipo
    FROM dated
    GROUP BY entidad, campo, run
    QUALIFY run = min(run) OVER (PARTITION BY entidad, campo)
),
converted AS (
    SELECT *, CASE
        WHEN tipo = 'bigint' AND is_integer THEN valor::BIGINT::VARCHAR
        WHEN tipo = 'double' AND is_number THEN (valor::DOUBLE + 0.0)::VARCHAR
        WHEN tipo = 'date' AND is_date OR tipo = 'string' THEN valor
    END AS kept
    FROM dated JOIN types USING (entidad, campo)
)
SELECT
    entidad, campo, tipo, actualizacion,
    count(kept) AS valores, count(DISTINCT kept) AS distintos, count(valor) - count(kept) AS rescatados
FROM converted
GROUP BY ALL
