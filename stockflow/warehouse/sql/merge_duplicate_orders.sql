WITH stored_orders AS (
    FROM wh_commandes UNION ALL FROM reload_commandes ANTI JOIN wh_commandes USING (commande_id)
), stored_lines AS (
    FROM wh_lignes UNION ALL FROM reload_lignes ANTI JOIN wh_lignes USING (ligne_id)
), grouped AS (
    SELECT commande_id, min(commande_id) OVER same AS survivor, count(*) OVER same AS group_size
    FROM stored_orders
    WINDOW same AS (PARTITION BY numero_commande, date_commande, revendeur_id,
                                 if(numero_commande IS NULL OR date_commande IS NULL, commande_id, NULL))
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY commande_id, produit_id, quantite, prix_unitaire_vente) AS held
    FROM stored_lines LEFT JOIN grouped USING (commande_id)
), remaining AS (
    FROM counted
    QUALIFY survivor IS NULL OR rank() OVER (PARTITION BY survivor, produit_id, quantite, prix_unitaire_vente
                                             ORDER BY held DESC, commande_id) = 1
)
SELECT coalesce(survivor, commande_id) AS commande_id, group_size, ligne_id, produit_id, quantite,
       prix_unitaire_vente
FROM remaining
UNION ALL BY NAME
SELECT commande_id, group_size FROM grouped ANTI JOIN remaining USING (survivor) WHERE commande_id = survivor
