SELECT f.revendeur_id, v.revendeur_id IS NOT NULL AS known_reseller, count(*) AS line_count,
       count(*) FILTER (numero_commande IS NULL OR commande_date IS NULL OR f.product_id IS NULL
                        OR quantity IS NULL OR unit_price IS NULL) AS incomplete,
       count(f.product_id) - count(p.product_id) AS unknown_product,
       count(*) FILTER (quantity <= 0 OR unit_price <= 0) AS non_positive,
       count(*) FILTER (f.region_id != v.region_id) AS wrong_region,
       count(*) FILTER (received_at::DATE - commande_date::DATE > 7) AS late
FROM order_feed f
LEFT JOIN src_revendeur v ON v.revendeur_id = f.revendeur_id
LEFT JOIN src_produit p ON p.product_id = f.product_id
GROUP BY f.revendeur_id, v.revendeur_id
