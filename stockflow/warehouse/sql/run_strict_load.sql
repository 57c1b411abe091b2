WITH regions AS (
    SELECT region_id AS row_id,
           CASE WHEN nom_region IS NULL THEN 'not_null' WHEN length(nom_region) > 255 THEN 'max_length'
                ELSE 'loaded' END AS outcome
    FROM wh_regions
), resellers AS (
    SELECT revendeur_id AS row_id,
           CASE WHEN nom_revendeur IS NULL THEN 'not_null'
                WHEN length(nom_revendeur) > 255 OR length(email_contact) > 255 THEN 'max_length'
                WHEN region_id IS NOT NULL
                 AND region_id NOT IN (SELECT row_id FROM regions WHERE outcome = 'loaded') THEN 'foreign_key'
                ELSE 'loaded' END AS outcome
    FROM wh_revendeurs
), products AS (
    SELECT produit_id AS row_id,
           CASE WHEN nom_produit IS NULL THEN 'not_null' WHEN length(nom_produit) > 255 THEN 'max_length'
                ELSE 'loaded' END AS outcome
    FROM wh_produits
), product_ids AS (
    SELECT row_id FROM products WHERE outcome = 'loaded'
), checked_lots AS (
    SELECT *, CASE WHEN product_id IS NULL OR quantite_produite IS NULL OR date_production IS NULL
                   THEN 'not_null'
                   WHEN TRY_CAST(quantite_produite AS INT) IS NULL THEN 'int_range'
                   WHEN product_id NOT IN (FROM product_ids) THEN 'foreign_key' END AS reason
    FROM wh_productions
), lots AS (
    SELECT production_id AS row_id, quantite_produite AS quantite,
           coalesce(reason, if(row_number() OVER versions = 1, 'loaded', 'duplicate_key')) AS outcome
    FROM checked_lots
    WINDOW versions AS (PARTITION BY production_id, reason
                        ORDER BY date_production, product_id, quantite_produite)
), headers AS (
    SELECT commande_id AS row_id,
           CASE WHEN numero_commande IS NULL OR date_commande IS NULL OR revendeur_id IS NULL THEN 'not_null'
                WHEN length(numero_commande) > 255 THEN 'max_length'
                WHEN revendeur_id NOT IN (SELECT row_id FROM resellers WHERE outcome = 'loaded')
                THEN 'foreign_key' ELSE 'loaded' END AS outcome
    FROM wh_commandes
), order_ids AS (
    SELECT row_id FROM headers WHERE outcome = 'loaded'
), lines AS (
    SELECT ligne_id AS row_id, quantite,
           CASE WHEN commande_id IS NULL OR produit_id IS NULL OR quantite IS NULL THEN 'not_null'
                WHEN TRY_CAST(quantite AS INT) IS NULL THEN 'int_range'
                WHEN commande_id NOT IN (FROM order_ids) OR produit_id NOT IN (FROM product_ids)
                THEN 'foreign_key' ELSE 'loaded' END AS outcome
    FROM wh_lignes
), movements AS (
    SELECT mouvement_id AS row_id, quantite,
           CASE WHEN length(type_mouvement) > 255 OR length(reference) > 255 THEN 'max_length'
                WHEN type_mouvement NOT IN ('ENTREE', 'SORTIE') THEN 'allowed_values'
                WHEN TRY_CAST(quantite AS INT) IS NULL THEN 'int_range'
                WHEN produit_id NOT IN (FROM product_ids)
                  OR commande_id IS NOT NULL AND commande_id NOT IN (FROM order_ids)
                THEN 'foreign_key' ELSE 'loaded' END AS outcome
    FROM wh_mouvements
)
SELECT 'wh_productions' AS table_name, * FROM lots
UNION ALL BY NAME SELECT 'wh_regions' AS table_name, * FROM regions
UNION ALL BY NAME SELECT 'wh_revendeurs' AS table_name, * FROM resellers
UNION ALL BY NAME SELECT 'wh_produits' AS table_name, * FROM products
UNION ALL BY NAME SELECT 'wh_commandes' AS table_name, * FROM headers
UNION ALL BY NAME SELECT 'wh_lignes' AS table_name, * FROM lines
UNION ALL BY NAME SELECT 'wh_mouvements' AS table_name, * FROM movements
