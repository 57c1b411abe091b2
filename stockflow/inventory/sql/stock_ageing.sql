WITH lots AS (
    SELECT produit_id, quantite, (max(date_mouvement) OVER ())::DATE - date_mouvement::DATE AS age,
           (sum(quantite) OVER (PARTITION BY produit_id))::BIGINT AS stock_actuel,
           sum(greatest(quantite, 0)) OVER (PARTITION BY produit_id ORDER BY date_mouvement DESC, mouvement_id)
               - quantite AS newer_units
    FROM wh_mouvements
), on_hand AS (
    SELECT *, least(quantite, stock_actuel - newer_units) AS units
    FROM lots WHERE quantite > 0 AND stock_actuel > newer_units
)
SELECT produit_id, stock_actuel,
       sum(if(age <= 30, units, 0))::BIGINT AS age_0_30,
       sum(if(age BETWEEN 31 AND 90, units, 0))::BIGINT AS age_31_90,
       sum(if(age BETWEEN 91 AND 180, units, 0))::BIGINT AS age_91_180,
       sum(if(age > 180, units, 0))::BIGINT AS age_over_180,
       (stock_actuel * prix_unitaire)::DECIMAL(38,2) AS stock_value
FROM on_hand JOIN wh_produits USING (produit_id)
GROUP BY produit_id, stock_actuel, prix_unitaire
