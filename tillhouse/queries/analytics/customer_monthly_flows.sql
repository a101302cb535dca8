-- uses: fact_ventas
WITH
active AS (SELECT DISTINCT customer_key, date_trunc('month', fecha_pedido)::DATE AS mes, true AS buys FROM fact_ventas),
before AS (SELECT customer_key, (mes + INTERVAL 1 MONTH)::DATE AS mes, true AS bought FROM active),
debuts AS (SELECT customer_key, min(mes) AS debut FROM active GROUP BY customer_key)
SELECT
    mes,
    count(buys) AS activos,
    count(*) FILTER (mes = debut) AS nuevos,
    count(*) FILTER (buys AND bought) AS retenidos,
    count(*) FILTER (bought IS NULL AND mes > debut) AS recuperados,
    count(*) FILTER (buys IS NULL) AS perdidos
FROM active FULL JOIN before USING (customer_key, mes)
JOIN debuts USING (customer_key)
WHERE mes <= (SELECT max(mes) FROM active)
GROUP BY mes
