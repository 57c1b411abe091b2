SELECT c.commande_id, c.numero_commande, c.date_commande, v.revendeur_name AS nom_revendeur,
       g.region_name AS nom_region, l.produit_id, p.nom_produit, l.quantite, l.prix_unitaire_vente,
       (l.quantite * l.prix_unitaire_vente)::DECIMAL(38,2) AS total_ligne
FROM wh_commandes c
LEFT JOIN src_revendeur v ON v.revendeur_id = c.revendeur_id
LEFT JOIN src_region g ON g.region_id = v.region_id
LEFT JOIN wh_lignes l ON l.commande_id = c.commande_id
LEFT JOIN wh_produits p ON p.produit_id = l.produit_id
