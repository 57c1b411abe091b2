WITH orphans (child_table, child_column, missing_id) AS (
    SELECT 'src_revendeur', 'region_id', region_id FROM src_revendeur ANTI JOIN src_region USING (region_id)
    UNION ALL
    SELECT 'wh_commandes', 'revendeur_id', revendeur_id
    FROM wh_commandes ANTI JOIN src_revendeur USING (revendeur_id)
    UNION ALL
    SELECT 'wh_productions', 'product_id', product_id
    FROM wh_productions ANTI JOIN wh_produits ON product_id = produit_id
    UNION ALL
    SELECT 'wh_lignes', 'produit_id', produit_id FROM wh_lignes ANTI JOIN wh_produits USING (produit_id)
    UNION ALL
    SELECT 'wh_mouvements', 'produit_id', produit_id FROM wh_mouvements ANTI JOIN wh_produits USING (produit_id)
    UNION ALL
    SELECT 'wh_lignes', 'commande_id', commande_id FROM wh_lignes ANTI JOIN wh_commandes USING (commande_id)
    UNION ALL
    SELECT 'wh_mouvements', 'commande_id', commande_id
    FROM wh_mouvements ANTI JOIN wh_commandes USING (commande_id)
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
