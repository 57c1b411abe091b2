WITH history AS (
    SELECT DISTINCT produit_id, date_mouvement, sum(quantite) OVER so_far AS stock,
           max(if(quantite > 0, date_mouvement, NULL)) OVER so_far AS last_restock
    FROM wh_mouvements
    WINDOW so_far AS (PARTITION BY produit_id ORDER BY date_mouvement)
), asked AS (
    SELECT * FROM wh_lignes JOIN wh_commandes USING (commande_id)
    WHERE produit_id IS NOT NULL AND date_commande IS NOT NULL
)
SELECT ligne_id, a.produit_id, date_commande, coalesce(stock, 0)::BIGINT AS stock_before, last_restock,
       quantite <= stock_before AS covered
FROM asked a ASOF LEFT JOIN history h ON a.produit_id = h.produit_id AND a.date_commande > h.date_mouvement
