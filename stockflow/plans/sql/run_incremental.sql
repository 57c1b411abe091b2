WITH products AS (
    SELECT produit_id, nom_produit FROM wh_produits
    UNION ALL
    SELECT product_id, product_name FROM src_produit WHERE product_id NOT IN (SELECT produit_id FROM wh_produits)
), productions AS (
    SELECT product_id, quantite_produite FROM wh_productions
    UNION ALL
    SELECT product_id, quantity FROM src_production ANTI JOIN wh_productions USING (production_id)
), sound AS (
    SELECT *, commande_date AS date_commande FROM order_feed
    WHERE numero_commande IS NOT NULL AND commande_date IS NOT NULL
      AND (revendeur_id IS NULL OR revendeur_id IN (SELECT revendeur_id FROM src_revendeur))
      AND (product_id IS NULL OR product_id IN (SELECT produit_id FROM products))
), left_out AS (
    SELECT numero_commande, date_commande
    FROM (SELECT DISTINCT numero_commande, date_commande, revendeur_id FROM sound)
    GROUP BY ALL HAVING count(*) > 1
    UNION
    SELECT numero_commande, date_commande FROM wh_commandes SEMI JOIN wh_lignes USING (commande_id)
), lines AS (
    SELECT produit_id, quantite FROM wh_lignes
    UNION ALL
    SELECT product_id, quantity FROM sound ANTI JOIN left_out USING (numero_commande, date_commande)
)
SELECT *, quantite_produite - quantite_vendue AS stock_disponible
FROM (
    SELECT produit_id, nom_produit,
           (SELECT coalesce(sum(quantite_produite), 0)::BIGINT FROM productions
            WHERE product_id = p.produit_id) AS quantite_produite,
           (SELECT coalesce(sum(quantite), 0)::BIGINT FROM lines
            WHERE produit_id = p.produit_id) AS quantite_vendue
    FROM products p
)
