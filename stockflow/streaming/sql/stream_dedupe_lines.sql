SELECT DISTINCT numero_commande, commande_date, revendeur_id, region_id, product_id, quantity, unit_price
FROM order_feed
