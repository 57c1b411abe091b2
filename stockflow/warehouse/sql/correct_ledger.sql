SELECT (SELECT coalesce(max(mouvement_id), 0) FROM wh_mouvements)
           + row_number() OVER (ORDER BY commande_id, produit_id) AS mouvement_id,
       produit_id, 'SORTIE' AS type_mouvement, expected - booked AS quantite, date_commande AS date_mouvement,
       'CORRECTION' AS reference, commande_id
FROM (
-- include: reconcile_ledger
) JOIN wh_commandes USING (commande_id)
WHERE date_commande IS NOT NULL
