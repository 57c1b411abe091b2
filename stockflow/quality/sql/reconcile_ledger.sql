WITH demanded AS (
    SELECT commande_id, produit_id, coalesce(-sum(abs(quantite)), 0) AS units FROM wh_lignes GROUP BY ALL
), taken AS (
    SELECT commande_id, produit_id, sum(quantite) AS units
    FROM wh_mouvements WHERE type_mouvement = 'SORTIE' GROUP BY ALL
)
SELECT commande_id, produit_id, coalesce(d.units, 0)::BIGINT AS expected, coalesce(t.units, 0)::BIGINT AS booked,
       booked - expected AS difference,
       CASE WHEN t.units IS NULL THEN 'not_booked' WHEN d.units IS NULL THEN 'no_line' ELSE 'mismatch' END
           AS finding
FROM demanded d FULL JOIN taken t USING (commande_id, produit_id)
WHERE commande_id IS NOT NULL AND produit_id IS NOT NULL AND expected != booked
