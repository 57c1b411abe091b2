WITH
-- include: numbered_feed
SELECT ligne_id AS mouvement_id, product_id AS produit_id, 'SORTIE' AS type_mouvement, -abs(quantity) AS quantite,
       commande_date AS date_mouvement, 'CMD-' || numero_commande AS reference, commande_id
FROM numbered_feed
UNION ALL
SELECT (SELECT count(*) FROM order_feed) + row_number() OVER (ORDER BY production_id), product_id, 'ENTREE',
       abs(quantity), date_production::TIMESTAMP, 'PROD-' || production_id, NULL
FROM src_production
