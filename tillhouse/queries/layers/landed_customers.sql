-- uses: csv_records
SELECT
    CASE WHEN cells[1] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(cells[1] AS BIGINT) END AS customer_id,
    cells[2] AS nombre,
    cells[3] AS apellido,
    cells[4] AS email,
    cells[5] AS ciudad,
    cells[6] AS pais,
    cells[7] AS fecha_registro,
    cells[8] AS segmento,
    modified_at AS _ingested_at,
    file_path AS _source_file,
    modified_at AS _source_modification_time
FROM csv_records
WHERE entidad = 'clientes'
