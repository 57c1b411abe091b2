WITH made AS (
    SELECT product_id AS produit_id, sum(quantite_produite) AS signed, sum(abs(quantite_produite)) AS unsigned
    FROM wh_productions GROUP BY ALL
), sold AS (
    SELECT produit_id, sum(quantite) AS signed, sum(abs(quantite)) AS unsigned FROM wh_lignes GROUP BY ALL
), moved AS (
    SELECT produit_id, sum(quantite) FILTER (type_mouvement = 'ENTREE') AS inflow,
           sum(quantite) FILTER (type_mouvement = 'SORTIE') AS outflow
    FROM wh_mouvements GROUP BY ALL
)
SELECT produit_id,
       (coalesce(made.signed, 0) - coalesce(sold.signed, 0))::BIGINT AS theoretical,
       (coalesce(inflow, 0) + coalesce(outflow, 0))::BIGINT AS booked,
       (coalesce(inflow, 0) - coalesce(made.unsigned, 0))::BIGINT AS inflow_gap,
       (coalesce(outflow, 0) + coalesce(sold.unsigned, 0))::BIGINT AS outflow_gap,
       (coalesce(made.unsigned - made.signed, 0) - coalesce(sold.unsigned - sold.signed, 0))::BIGINT AS sign_gap
FROM made FULL JOIN sold USING (produit_id) FULL JOIN moved USING (produit_id)
WHERE produit_id IS NOT NULL AND booked != theoretical
