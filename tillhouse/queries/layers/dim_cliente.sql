-- uses: silver_clientes
SELECT
    customer_id AS customer_key, customer_id, nombre, apellido,
    concat_ws(' ', nombre, apellido) AS nombre_completo,
    email, ciudad, pais, fecha_registro, segmento
FROM silver_clientes
