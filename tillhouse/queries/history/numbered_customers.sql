-- uses: cleaned_customers
SELECT
    *,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY _source_modification_time, _source_file,
            nombre, apellido, email, ciudad, pais, fecha_registro, segmento
    ) AS arrival
FROM cleaned_customers
