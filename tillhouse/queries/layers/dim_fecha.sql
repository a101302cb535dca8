-- uses: silver_pedidos
SELECT
    strftime(fecha, '%Y%m%d')::INTEGER AS date_key,
    fecha,
    year(fecha)::INTEGER AS anio,
    quarter(fecha)::INTEGER AS trimestre,
    month(fecha)::INTEGER AS mes_numero,
    monthname(fecha) AS mes_nombre,
    day(fecha)::INTEGER AS dia_mes,
    (dayofweek(fecha) + 1)::INTEGER AS dia_semana_numero,
    dayname(fecha) AS dia_semana_nombre,
    weekofyear(fecha)::INTEGER AS semana_anio
FROM (SELECT DISTINCT fecha_pedido AS fecha FROM silver_pedidos WHERE fecha_pedido IS NOT NULL)
