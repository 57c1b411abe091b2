WITH lines AS (
    SELECT produit_id, date_commande, quantite FROM wh_lignes JOIN wh_commandes USING (commande_id)
    UNION ALL
    SELECT product_id, commande_date, quantity
    FROM order_feed f
    ANTI JOIN wh_commandes c ON c.numero_commande = f.numero_commande AND c.date_commande = f.commande_date
)
SELECT produit_id, date_commande::DATE AS order_day, count(*) AS line_count,
       coalesce(sum(quantite), 0)::BIGINT AS units
FROM lines
WHERE produit_id IS NOT NULL AND date_commande IS NOT NULL
GROUP BY ALL
