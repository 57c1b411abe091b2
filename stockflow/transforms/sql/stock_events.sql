SELECT 'reception' AS event_type, production_id AS source_id, date_production::TIMESTAMP AS event_date,
       product_id AS produit_id, quantity AS quantite
FROM src_production
UNION ALL
SELECT 'commande', feed_pos, date_commande, produit_id, quantite FROM keyed_feed
