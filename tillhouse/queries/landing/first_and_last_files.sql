-- Each file twice: its first upload with F before the path, and its last with L.
SELECT * REPLACE ('F' || file_path AS file_path)
FROM landing_uploads
QUALIFY row_number() OVER (PARTITION BY entidad, file_path ORDER BY modified_at, upload_id) = 1
UNION ALL
SELECT * REPLACE ('L' || file_path AS file_path)
FROM landing_uploads
QUALIFY row_number() OVER (PARTITION BY entidad, file_path ORDER BY modified_at DESC, upload_id DESC) = 1
