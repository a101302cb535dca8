-- uses: json_files
SELECT upload_id, entidad, file_path, modified_at, unnest(records) AS record
FROM json_files
