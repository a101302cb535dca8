-- uses: basket_entries
SELECT
    a.product_key AS producto_a, b.product_key AS producto_b,
    count(*) AS pedidos,
    pedidos / a.support AS confianza_ab,
    pedidos / b.support AS confianza_ba,
    pedidos * a.baskets / (a.support * b.support) AS lift
FROM basket_entries AS a JOIN basket_entries AS b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.support, b.support, a.baskets
HAVING pedidos >= 3
