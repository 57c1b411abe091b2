SELECT table_name, numero_commande, commande_date, revendeur_id, region_id, product_id, quantity, unit_price
FROM (
    SELECT DISTINCT 'resellers' AS table_name, revendeur_id, region_id FROM order_feed
    UNION ALL BY NAME
    SELECT DISTINCT 'products' AS table_name, product_id, unit_price FROM order_feed
    UNION ALL BY NAME
    SELECT DISTINCT 'orders' AS table_name, numero_commande, commande_date, revendeur_id FROM order_feed
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, numero_commande, product_id, quantity, unit_price FROM order_feed
)
