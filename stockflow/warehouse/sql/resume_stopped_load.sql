WITH missing AS (
    SELECT 0 AS side, ligne_id AS place, produit_id, 'SORTIE' AS type_mouvement, -abs(quantite) AS quantite,
           date_commande AS date_mouvement, 'CMD-' || numero_commande AS reference, commande_id
    FROM wh_lignes JOIN wh_commandes USING (commande_id) ANTI JOIN wh_mouvements USING (commande_id)
    WHERE produit_id IS NOT NULL AND quantite IS NOT NULL AND date_commande IS NOT NULL
    UNION ALL
    SELECT 1, production_id, product_id, 'ENTREE', abs(quantite_produite), date_production::TIMESTAMP,
           'PROD-' || production_id, NULL
    FROM wh_productions ANTI JOIN wh_mouvements ON reference = 'PROD-' || production_id
    WHERE product_id IS NOT NULL AND quantite_produite IS NOT NULL AND date_production IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY production_id ORDER BY date_production, product_id, quantite_produite) = 1
)
SELECT (SELECT coalesce(max(mouvement_id), 0) FROM wh_mouvements) + row_number() OVER (ORDER BY side, place)
           AS mouvement_id,
       * EXCLUDE (side, place)
FROM missing
