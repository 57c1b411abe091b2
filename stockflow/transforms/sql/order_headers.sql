SELECT if(complete, dense_rank() OVER (PARTITION BY complete ORDER BY numero_commande, date_commande), NULL)
           AS commande_id,
       numero_commande, date_commande, revendeur_id
FROM (
    SELECT DISTINCT numero_commande, commande_date AS date_commande, revendeur_id,
           numero_commande IS NOT NULL AND commande_date IS NOT NULL AS complete
    FROM order_feed
)
