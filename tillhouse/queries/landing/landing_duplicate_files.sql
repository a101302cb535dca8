-- uses: landing_upload_audit
SELECT
    entidad, file_path,
    first(file_path) OVER (PARTITION BY entidad, contenido ORDER BY modified_at, upload_id) AS original,
    registros
FROM landing_upload_audit
JOIN landing_uploads USING (upload_id, entidad, file_path)
WHERE resultado = 'ingested'
QUALIFY file_path <> original
