SELECT feed_pos,
       regexp_replace(f.numero_commande, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS numero_commande,
       commande_date AS date_commande, revendeur_id,
       regexp_replace(coalesce(revendeur_name, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS nom_revendeur
FROM order_feed f LEFT JOIN src_revendeur USING (revendeur_id)
WHERE feed_pos IN (SELECT min(feed_pos) FROM order_feed WHERE numero_commande IS NOT NULL GROUP BY numero_commande)
