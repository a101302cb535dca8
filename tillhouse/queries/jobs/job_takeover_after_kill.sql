SELECT 'killed' AS momento, tabla, filas, ventas
FROM (
    WITH landing_uploads AS (FROM landing_uploads WHERE modified_at < TIMESTAMPTZ '2025-03-01 00:00:00+00')
    FROM ({{scheduled_job_end_to_end}})
)
WHERE capa = 'dashboard' OR tabla = 'fact_ventas'
UNION ALL
SELECT 'recovered', tabla, filas, ventas FROM ({{scheduled_job_end_to_end}})
