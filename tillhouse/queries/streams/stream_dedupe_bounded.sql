-- uses: cleaned_lines
WITH RECURSIVE chosen (order_item_id, _source_modification_time) AS (
    SELECT order_item_id, min(_source_modification_time) FROM cleaned_lines GROUP BY order_item_id
    UNION ALL
    SELECT order_item_id, min(later._source_modification_time)
    FROM chosen JOIN cleaned_lines AS later USING (order_item_id)
    WHERE later._source_modification_time > chosen._source_modification_time + INTERVAL 168 HOUR
    GROUP BY order_item_id
)
SELECT * EXCLUDE (_ingested_at)
FROM cleaned_lines SEMI JOIN chosen USING (order_item_id, _source_modification_time)
QUALIFY row_number() OVER (
    PARTITION BY order_item_id, _source_modification_time
    ORDER BY _source_file, order_id, product_id, cantidad, precio_unitario, descuento
) = 1
