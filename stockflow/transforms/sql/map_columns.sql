SELECT 'order_feed' AS feed, feed_pos, NULL AS commande_id, numero_commande, commande_date AS date_commande,
       revendeur_id, product_id AS produit_id, quantity AS quantite, unit_price AS prix_unitaire_vente
FROM order_feed
UNION ALL
SELECT 'keyed_feed', feed_pos, commande_id, NULL, date_commande, revendeur_id, produit_id, quantite, prix_unitaire
FROM keyed_feed
