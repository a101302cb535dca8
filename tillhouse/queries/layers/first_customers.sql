-- uses: cleaned_customers
SELECT *
FROM cleaned_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _source_modification_time, _source_file,
        nombre, apellido, email, ciudad, pais, fecha_registro, segmento, _ingested_at
) = 1
