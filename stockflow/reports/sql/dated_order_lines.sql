SELECT ligne_id, commande_id, produit_id, quantite, date_commande AS date
FROM wh_lignes JOIN wh_commandes USING (commande_id)
