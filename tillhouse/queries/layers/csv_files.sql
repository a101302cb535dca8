-- uses: landed_files
SELECT
    upload_id, entidad, file_path, modified_at,
    [
        [
            nullif(if(cell SIMILAR TO '"([^"]|"")*" *', replace(rtrim(cell, ' ')[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*" *|[^,]*),', 1)
        ]
        FOR line IN regexp_split_to_array(contenido, '\r?\n') IF regexp_matches(line, '\S')
    ] AS lines
FROM landed_files
WHERE entidad IN ('clientes', 'productos')
