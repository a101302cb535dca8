SELECT *
FROM landing_uploads
QUALIFY row_number() OVER (PARTITION BY entidad, file_path ORDER BY modified_at DESC, upload_id DESC) = 1
