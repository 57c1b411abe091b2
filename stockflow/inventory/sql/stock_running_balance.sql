SELECT mouvement_id, produit_id, date_mouvement, quantite,
       (sum(quantite) OVER (PARTITION BY produit_id ORDER BY date_mouvement, mouvement_id))::BIGINT AS stock_after,
       CASE WHEN stock_after <= 0 THEN 'RUPTURE' WHEN stock_after <= 10 THEN 'FAIBLE' ELSE 'OK' END AS statut_stock
FROM wh_mouvements
