-- uses: silver_verdicts
SELECT
    make_timestamp(epoch_us(_ingested_at))::DATE AS fecha_ingesta,
    regla,
    count(*) AS evaluadas,
    count(*) FILTER (broken) AS incumplidas,
    incumplidas / evaluadas AS tasa
FROM silver_verdicts JOIN first_lines ON tabla = 'silver_detalle_pedidos' AND clave = order_item_id
GROUP BY fecha_ingesta, regla
