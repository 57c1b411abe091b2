WITH offered AS (
    SELECT numero_commande, commande_date, count(*) AS feed_lines,
           list_sort(list([product_id, quantity, unit_price]::VARCHAR)) AS content
    FROM order_feed WHERE numero_commande IS NOT NULL AND commande_date IS NOT NULL
    GROUP BY ALL
), matches AS (
    SELECT numero_commande, date_commande AS commande_date, min(commande_id) AS commande_id
    FROM wh_commandes GROUP BY ALL
), held AS (
    SELECT commande_id, count(*) AS lines,
           list_sort(list([produit_id, quantite, prix_unitaire_vente]::VARCHAR)) AS content
    FROM wh_lignes GROUP BY ALL
)
SELECT numero_commande, commande_date, commande_id, feed_lines, coalesce(lines, 0) AS stored_lines,
       CASE WHEN commande_id IS NULL THEN 'new' WHEN lines IS NULL THEN 'no_lines'
            WHEN offered.content = held.content THEN 'same' ELSE 'changed' END AS finding
FROM offered LEFT JOIN matches USING (numero_commande, commande_date) LEFT JOIN held USING (commande_id)
