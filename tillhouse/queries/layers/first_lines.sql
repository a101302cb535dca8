-- uses: cleaned_lines
SELECT *
FROM cleaned_lines
WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY _source_modification_time, _source_file,
        order_id, product_id, cantidad, precio_unitario, descuento, _ingested_at
) = 1
