WITH balances AS (
    SELECT *, (sum(quantite) OVER (PARTITION BY produit_id ORDER BY mouvement_id))::BIGINT AS stock_after,
           CASE WHEN stock_after <= 0 THEN 'RUPTURE' WHEN stock_after <= 10 THEN 'FAIBLE' ELSE 'OK' END
               AS new_status
    FROM wh_mouvements
)
SELECT mouvement_id, produit_id, date_mouvement,
       lag(new_status, 1, 'RUPTURE') OVER (PARTITION BY produit_id ORDER BY mouvement_id) AS old_status,
       new_status, stock_after
FROM balances
QUALIFY old_status != new_status
