SELECT p.produit_id, p.nom_produit, p.prix_unitaire,
       coalesce(sum(quantite) FILTER (type_mouvement = 'ENTREE'), 0)::BIGINT AS total_entrees,
       coalesce(sum(quantite) FILTER (type_mouvement = 'SORTIE'), 0)::BIGINT AS total_sorties,
       total_entrees + total_sorties AS stock_actuel,
       CASE WHEN stock_actuel <= 0 THEN 'RUPTURE' WHEN stock_actuel <= 10 THEN 'FAIBLE' ELSE 'OK' END
           AS statut_stock,
       coalesce(strftime(max(date_mouvement) FILTER (type_mouvement = 'SORTIE'), '%Y-%m-%d %H:%M:%S'), 'Jamais')
           AS derniere_commande,
       count(DISTINCT commande_id) FILTER (type_mouvement = 'SORTIE') AS nombre_commandes_total
FROM wh_produits p LEFT JOIN wh_mouvements m USING (produit_id)
GROUP BY p.produit_id, p.nom_produit, p.prix_unitaire
