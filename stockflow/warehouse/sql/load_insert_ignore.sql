SELECT *, 'stored' AS origin FROM wh_commandes
UNION ALL
SELECT commande_id, NULL, date_commande, revendeur_id, 'new'
FROM keyed_feed ANTI JOIN wh_commandes USING (commande_id)
WHERE commande_id IS NOT NULL
  AND (revendeur_id IS NULL OR revendeur_id IN (SELECT revendeur_id FROM src_revendeur))
QUALIFY row_number() OVER (PARTITION BY commande_id ORDER BY feed_pos) = 1
