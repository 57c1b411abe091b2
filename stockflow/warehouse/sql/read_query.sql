-- The default statement: sales per product and month.
SELECT produit_id, nom_produit, date_trunc('month', date_commande)::DATE AS month_start,
       sum(quantite)::BIGINT AS units, sum(quantite * prix_unitaire_vente) AS revenue
FROM wh_lignes JOIN wh_commandes USING (commande_id) JOIN wh_produits USING (produit_id)
GROUP BY ALL
