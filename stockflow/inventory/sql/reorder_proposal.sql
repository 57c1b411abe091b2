WITH aged AS (
    SELECT *, (max(date_mouvement) OVER ())::DATE - date_mouvement::DATE AS age FROM wh_mouvements
)
SELECT produit_id, coalesce(sum(quantite), 0)::BIGINT AS stock_actuel,
       coalesce(-sum(quantite) FILTER (quantite < 0 AND age < 90), 0)::BIGINT AS outflow_90d,
       greatest(stock_actuel, 0) * 90 / nullif(outflow_90d, 0) AS days_of_cover,
       greatest(0, ceil(outflow_90d / 3)::BIGINT - stock_actuel) AS reorder_units
FROM wh_produits LEFT JOIN aged USING (produit_id)
GROUP BY produit_id
