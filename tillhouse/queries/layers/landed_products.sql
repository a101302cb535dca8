-- uses: csv_records
SELECT
    CASE WHEN cells[1] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(cells[1] AS BIGINT) END AS product_id,
    cells[2] AS nombre_producto,
    cells[3] AS categoria,
    cells[4] AS subcategoria,
    CASE WHEN cells[5] SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
        THEN TRY_CAST(cells[5] AS DOUBLE) END AS precio_unitario,
    cells[6] AS proveedor,
    CASE WHEN cells[7] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(cells[7] AS BIGINT) END AS stock_actual,
    modified_at AS _ingested_at,
    file_path AS _source_file,
    modified_at AS _source_modification_time
FROM csv_records
WHERE entidad = 'productos'
