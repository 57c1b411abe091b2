WITH totals AS (
    SELECT min(feed_pos) AS feed_pos, count(*) AS line_count,
           if(count(quantite * prix_unitaire) = count(*), sum(quantite * prix_unitaire), NULL) AS montant_total
    FROM keyed_feed WHERE commande_id IS NOT NULL GROUP BY commande_id
)
SELECT commande_id, revendeur_id, date_commande, line_count, montant_total
FROM totals JOIN keyed_feed USING (feed_pos)
