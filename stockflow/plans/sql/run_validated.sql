WITH inflows AS (
    SELECT product_id, sum(abs(quantity)) AS units FROM src_production GROUP BY ALL
), outflows AS (
    SELECT product_id, -sum(abs(quantity)) AS units, max(commande_date) AS latest,
           count(DISTINCT (numero_commande, commande_date::DATE)) AS orders
    FROM order_feed SEMI JOIN src_revendeur USING (revendeur_id)
    WHERE numero_commande IS NOT NULL AND commande_date IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT product_id AS produit_id,
       regexp_replace(product_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS nom_produit,
       cout_unitaire AS prix_unitaire,
       coalesce(i.units, 0)::BIGINT AS total_entrees, coalesce(o.units, 0)::BIGINT AS total_sorties,
       total_entrees + total_sorties AS stock_actuel,
       CASE WHEN stock_actuel <= 0 THEN 'RUPTURE' WHEN stock_actuel <= 10 THEN 'FAIBLE' ELSE 'OK' END
           AS statut_stock,
       coalesce(strftime(latest, '%Y-%m-%d %H:%M:%S'), 'Jamais') AS derniere_commande,
       coalesce(orders, 0) AS nombre_commandes_total
FROM src_produit LEFT JOIN inflows i USING (product_id) LEFT JOIN outflows o USING (product_id)
