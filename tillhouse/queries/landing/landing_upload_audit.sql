-- uses: csv_files, json_files
WITH readable (upload_id, records) AS (
    SELECT upload_id, len(lines[2:]) FROM csv_files
    UNION ALL SELECT upload_id, len(records) FROM json_files
)
SELECT
    upload.upload_id, entidad, file_path,
    CASE
        WHEN upload.upload_id <> earliest.upload_id THEN 'overwrite'
        WHEN records IS NULL THEN 'unreadable'
        WHEN records = 0 THEN 'empty'
        ELSE 'ingested'
    END AS resultado,
    coalesce(records, 0) AS registros,
    CASE WHEN resultado = 'overwrite' THEN upload.contenido <> earliest.contenido END AS cambiado
FROM landing_uploads AS upload
JOIN landed_files AS earliest USING (entidad, file_path)
LEFT JOIN readable ON readable.upload_id = upload.upload_id
