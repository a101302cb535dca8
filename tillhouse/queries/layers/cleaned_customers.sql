SELECT
    customer_id,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(nombre, ' '), ' ')], ' ')
        AS nombre,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(apellido, ' '), ' ')], ' ')
        AS apellido,
    lower(trim(email, ' ')) AS email,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(ciudad, ' '), ' ')], ' ')
        AS ciudad,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(pais, ' '), ' ')], ' ')
        AS pais,
    CASE WHEN fecha_registro SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND fecha_registro >= '0001'
        THEN TRY_CAST(fecha_registro AS DATE) END AS fecha_registro,
    trim(segmento, ' ') AS segmento,
    _ingested_at, _source_file, _source_modification_time
FROM clientes_raw
