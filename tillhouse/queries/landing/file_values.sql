-- uses: csv_records, json_files
WITH
members AS (
    SELECT
        entidad, file_path, modified_at,
        unnest(regexp_extract_all(contenido, '("(?:[^"\\]|\\.)*")\s*:\s*("(?:[^"\\]|\\.)*"|[^\s,}]+)', 1)) AS name,
        unnest(regexp_extract_all(contenido, '("(?:[^"\\]|\\.)*")\s*:\s*("(?:[^"\\]|\\.)*"|[^\s,}]+)', 2)) AS written
    FROM landed_files SEMI JOIN json_files USING (upload_id)
),
cells AS (
    SELECT entidad, file_path, modified_at, header, generate_subscripts(cells, 1) AS place, unnest(cells) AS written
    FROM csv_records
),
all_values (entidad, file_path, modified_at, campo, place, written, valor) AS (
    SELECT entidad, file_path, modified_at, header[place], place, written, written FROM cells
    UNION ALL SELECT entidad, file_path, modified_at, unnest(lines[1]), NULL, NULL, NULL FROM csv_files
    UNION ALL
    SELECT
        entidad, file_path, modified_at, name ->> '$', NULL, written,
        CASE WHEN written LIKE '"%' THEN written ->> '$' ELSE nullif(written, 'null') END
    FROM members
)
SELECT
    *,
    written SIMILAR TO '[+-]?[0-9]+' AND TRY_CAST(written AS BIGINT) IS NOT NULL AS is_integer,
    written SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' AS is_number,
    written SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND TRY_CAST(written AS DATE) IS NOT NULL AS is_date
FROM all_values
