WITH inflows AS (
    SELECT product_id, sum(abs(quantity)) AS units FROM src_production GROUP BY ALL
), outflows AS (
    SELECT product_id, -sum(abs(quantity)) AS units, max(commande_date) AS last_order
    FROM order_feed WHERE quantity IS NOT NULL GROUP BY ALL
)
SELECT product_id AS produit_id,
       coalesce(i.units, 0)::BIGINT AS total_entrees, coalesce(o.units, 0)::BIGINT AS total_sorties,
       total_entrees + total_sorties AS stock_actuel,
       CASE WHEN stock_actuel <= 0 THEN 'RUPTURE' WHEN stock_actuel <= 10 THEN 'FAIBLE' ELSE 'OK' END
           AS statut_stock,
       last_order
FROM src_produit LEFT JOIN inflows i USING (product_id) LEFT JOIN outflows o USING (product_id)
WHERE i.units IS NOT NULL OR o.units IS NOT NULL
