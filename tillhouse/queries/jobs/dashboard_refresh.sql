-- uses: mart_kpis, mart_daily_trend, mart_by_category, mart_by_channel
-- uses: mart_by_segment, mart_by_country, mart_top_customers, mart_by_city
-- uses: mart_product_ranking, mart_subcategory_ranking, mart_inventory
-- uses: mart_order_status, mart_discount_impact, mart_reconciliation, mart_star_coverage
SELECT * FROM (
    SELECT 'mart_kpis', 'resumen', count(*), sum(ventas) FROM mart_kpis
    UNION ALL SELECT 'mart_daily_trend', 'resumen', count(*), sum(ventas) FROM mart_daily_trend
    UNION ALL SELECT 'mart_by_category', 'resumen', count(*), sum(ventas) FROM mart_by_category
    UNION ALL SELECT 'mart_by_channel', 'resumen', count(*), sum(ventas) FROM mart_by_channel
    UNION ALL SELECT 'mart_by_segment', 'clientes', count(*), sum(ventas) FROM mart_by_segment
    UNION ALL SELECT 'mart_by_country', 'clientes', count(*), sum(ventas) FROM mart_by_country
    UNION ALL SELECT 'mart_top_customers', 'clientes', count(*), sum(ventas) FROM mart_top_customers
    UNION ALL SELECT 'mart_by_city', 'clientes', count(*), sum(ventas) FROM mart_by_city
    UNION ALL SELECT 'mart_product_ranking', 'productos', count(*), sum(ventas) FROM mart_product_ranking
    UNION ALL SELECT 'mart_subcategory_ranking', 'productos', count(*), sum(ventas) FROM mart_subcategory_ranking
    UNION ALL SELECT 'mart_inventory', 'productos', count(*), sum(ventas) FROM mart_inventory
    UNION ALL SELECT 'mart_order_status', 'operacion', count(*), sum(ventas) FROM mart_order_status
    UNION ALL SELECT 'mart_discount_impact', 'operacion', count(*), sum(ventas) FROM mart_discount_impact
    UNION ALL SELECT 'mart_reconciliation', 'operacion', count(*), sum(ventas) FROM mart_reconciliation
    UNION ALL SELECT 'mart_star_coverage', 'operacion', count(*), NULL FROM mart_star_coverage
) AS datasets (dataset, pagina, filas, ventas)
