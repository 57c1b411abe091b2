WITH spans AS (
    SELECT *, sum(abs(quantite)) OVER (PARTITION BY produit_id, quantite > 0 ORDER BY date_mouvement, mouvement_id)
                  AS last_unit,
           last_unit - abs(quantite) AS units_before,
           sum(greatest(quantite, 0)) OVER (PARTITION BY produit_id) AS supply
    FROM wh_mouvements WHERE quantite != 0
)
SELECT o.mouvement_id AS sortie_id, i.mouvement_id AS entree_id, o.produit_id,
       (least(o.last_unit, i.last_unit) - greatest(o.units_before, i.units_before))::BIGINT AS units,
       (o.date_mouvement::DATE - i.date_mouvement::DATE)::INT AS days_held
FROM spans o
JOIN spans i ON i.produit_id = o.produit_id AND i.units_before < o.last_unit AND o.units_before < i.last_unit
WHERE o.quantite < 0 AND i.quantite > 0
UNION ALL
SELECT mouvement_id, NULL, produit_id, (last_unit - greatest(units_before, supply))::BIGINT, NULL
FROM spans WHERE quantite < 0 AND last_unit > supply
