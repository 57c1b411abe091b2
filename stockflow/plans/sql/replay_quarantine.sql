WITH screened AS (
    SELECT feed_pos, numero_commande, commande_date::DATE AS order_day,
           CASE WHEN numero_commande IS NULL OR commande_date IS NULL OR revendeur_id IS NULL
                     OR product_id IS NULL OR quantity IS NULL THEN 'incomplete'
                WHEN revendeur_id NOT IN (SELECT revendeur_id FROM wh_revendeurs) THEN 'unknown_reseller'
                WHEN product_id NOT IN (SELECT produit_id FROM wh_produits) THEN 'unknown_product'
           END AS first_reason,
           CASE WHEN numero_commande IS NULL OR commande_date IS NULL OR revendeur_id IS NULL
                     OR product_id IS NULL OR quantity IS NULL THEN 'incomplete'
                WHEN revendeur_id NOT IN (SELECT revendeur_id FROM wh_revendeurs
                                          UNION SELECT revendeur_id FROM src_revendeur) THEN 'unknown_reseller'
                WHEN product_id NOT IN (SELECT produit_id FROM wh_produits
                                        UNION SELECT product_id FROM src_produit) THEN 'unknown_product'
           END AS second_reason
    FROM order_feed
), accepted AS (
    SELECT feed_pos, (first_reason IS NOT NULL, feed_pos) AS turn,
           min(turn) OVER (PARTITION BY numero_commande, order_day) AS order_turn
    FROM screened
    WHERE second_reason IS NULL
), numbered AS (
    SELECT feed_pos, dense_rank() OVER (ORDER BY order_turn) AS commande_id,
           row_number() OVER (ORDER BY turn) AS ligne_id
    FROM accepted
)
SELECT feed_pos,
       CASE WHEN first_reason IS NULL THEN 'loaded' WHEN second_reason IS NULL THEN 'recovered'
            ELSE 'held' END AS outcome,
       first_reason, second_reason, commande_id, ligne_id
FROM screened LEFT JOIN numbered USING (feed_pos)
