WITH emails AS (
-- include: reseller_emails
), regions AS (
    FROM wh_regions UNION ALL FROM src_region ANTI JOIN wh_regions USING (region_id)
), first_resellers AS (
    FROM wh_revendeurs WHERE region_id IS NULL OR region_id IN (SELECT region_id FROM wh_regions)
), resellers AS (
    FROM first_resellers
    UNION ALL
    SELECT revendeur_id, revendeur_name, region_id, email_compact
    FROM src_revendeur JOIN emails USING (revendeur_id) ANTI JOIN first_resellers USING (revendeur_id)
    WHERE region_id IN (SELECT region_id FROM regions)
), products AS (
    FROM wh_produits UNION ALL FROM src_produit ANTI JOIN wh_produits ON product_id = produit_id
), lots AS (
    FROM wh_productions
    QUALIFY row_number() OVER (PARTITION BY production_id
                               ORDER BY date_production, product_id, quantite_produite) = 1
    UNION ALL FROM src_production ANTI JOIN wh_productions USING (production_id)
), headers AS (
    FROM wh_commandes
    WHERE revendeur_id IS NULL OR revendeur_id IN (SELECT revendeur_id FROM first_resellers)
), order_rows AS (
    SELECT 'LignesCommande' AS table_name, ligne_id AS row_id, * FROM wh_lignes
    UNION ALL BY NAME SELECT 'MouvementsStock' AS table_name, mouvement_id AS row_id, * FROM wh_mouvements
)
SELECT 'Regions' AS table_name, region_id AS row_id, * FROM regions
UNION ALL BY NAME SELECT 'Revendeurs' AS table_name, revendeur_id AS row_id, * FROM resellers
UNION ALL BY NAME SELECT 'Produits' AS table_name, produit_id AS row_id, * FROM products
UNION ALL BY NAME SELECT 'Productions' AS table_name, production_id AS row_id, * FROM lots
UNION ALL BY NAME SELECT 'Commandes' AS table_name, commande_id AS row_id, * FROM headers
UNION ALL BY NAME FROM order_rows
WHERE (commande_id IS NULL OR commande_id IN (SELECT commande_id FROM headers))
  AND (produit_id IS NULL OR produit_id IN (SELECT produit_id FROM wh_produits))
