WITH counted (table_name, key_column, row_count, keyed, different) AS (
    SELECT 'src_produit', 'product_id', count(*), count(product_id), count(DISTINCT product_id)
    FROM src_produit UNION ALL
    SELECT 'src_production', 'production_id', count(*), count(production_id), count(DISTINCT production_id)
    FROM src_production UNION ALL
    SELECT 'wh_produits', 'produit_id', count(*), count(produit_id), count(DISTINCT produit_id)
    FROM wh_produits UNION ALL
    SELECT 'wh_productions', 'production_id', count(*), count(production_id), count(DISTINCT production_id)
    FROM wh_productions UNION ALL
    SELECT 'wh_commandes', 'commande_id', count(*), count(commande_id), count(DISTINCT commande_id)
    FROM wh_commandes UNION ALL
    SELECT 'wh_lignes', 'ligne_id', count(*), count(ligne_id), count(DISTINCT ligne_id)
    FROM wh_lignes UNION ALL
    SELECT 'wh_mouvements', 'mouvement_id', count(*), count(mouvement_id), count(DISTINCT mouvement_id)
    FROM wh_mouvements UNION ALL
    SELECT 'wh_commandes', 'numero_commande', count(*), count(numero_commande), count(DISTINCT numero_commande)
    FROM wh_commandes UNION ALL
    SELECT 'order_feed', 'numero_commande', count(*), count(numero_commande), count(DISTINCT numero_commande)
    FROM order_feed UNION ALL
    SELECT 'keyed_feed', 'commande_id', count(*), count(commande_id), count(DISTINCT commande_id)
    FROM keyed_feed
)
SELECT table_name, key_column, row_count, row_count - keyed AS null_keys, keyed - different AS surplus_rows,
       CASE WHEN null_keys > 0 THEN 'fail' WHEN surplus_rows > 0 THEN 'warn' ELSE 'ok' END AS verdict
FROM counted
