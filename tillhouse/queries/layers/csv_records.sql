-- uses: csv_files
SELECT upload_id, entidad, file_path, modified_at, lines[1] AS header, unnest(lines[2:]) AS cells
FROM csv_files
