WITH
-- include: numbered_feed
SELECT ligne_id, commande_id, product_id AS produit_id, quantity AS quantite, unit_price AS prix_unitaire_vente
FROM numbered_feed
