WITH totals AS (
    SELECT min(feed_pos) AS feed_pos,
           if(count(quantity * unit_price) = count(*), sum(quantity * unit_price), NULL) AS montant_total
    FROM order_feed WHERE numero_commande IS NOT NULL GROUP BY numero_commande
)
SELECT row_number() OVER (ORDER BY feed_pos) AS commande_id, numero_commande, commande_date AS date_commande,
       revendeur_id, montant_total, 'En cours' AS etat_commande
FROM totals JOIN order_feed USING (feed_pos)
