-- uses: landed_files
SELECT upload_id, entidad, file_path, modified_at, json_extract(document, '$[*]') AS records
FROM (
    SELECT *, TRY_CAST(contenido AS JSON) AS document
    FROM landed_files
    WHERE entidad IN ('pedidos', 'detalle_pedidos')
)
WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
