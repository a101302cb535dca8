-- uses: basket_entries
WITH RECURSIVE
common AS (SELECT * FROM basket_entries WHERE support >= 5 AND 1000 * support >= baskets),
occurrences (order_id, items, support, baskets) AS (
    SELECT order_id, [product_key], support, baskets FROM common
    UNION ALL
    SELECT * FROM (
        SELECT
            order_id, list_append(items, product_key) AS grown,
            count(*) OVER (PARTITION BY items, product_key) AS holding, common.baskets
        FROM occurrences JOIN common USING (order_id)
        WHERE product_key > items[-1]
    )
    WHERE holding >= 5 AND 1000 * holding >= baskets
)
SELECT DISTINCT
    array_to_string(items, ',') AS productos, len(items)::INTEGER AS tamano,
    support AS pedidos, support / baskets AS soporte
FROM occurrences
WHERE len(items) > 1
