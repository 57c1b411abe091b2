WITH dated AS (
    SELECT produit_id, quantite, date_trunc('month', date_mouvement)::DATE AS moved_in FROM wh_mouvements
), grid AS (
    SELECT * FROM wh_produits, (SELECT DISTINCT moved_in AS month_start FROM dated)
)
SELECT produit_id, month_start,
       coalesce(sum(quantite) FILTER (moved_in < month_start), 0)::BIGINT AS opening,
       coalesce(sum(quantite) FILTER (moved_in = month_start AND quantite > 0), 0)::BIGINT AS inflow,
       coalesce(sum(quantite) FILTER (moved_in = month_start AND quantite < 0), 0)::BIGINT AS outflow,
       opening + inflow + outflow AS closing, (closing * prix_unitaire)::DECIMAL(38,2) AS closing_value
FROM grid LEFT JOIN dated USING (produit_id)
GROUP BY produit_id, month_start, prix_unitaire
