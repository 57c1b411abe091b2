SELECT produit_id, nom_produit,
       unnest(['quantite_produite', 'quantite_vendue', 'stock_disponible']) AS metric,
       unnest([quantite_produite, quantite_vendue, stock_disponible]) AS units
FROM (
-- include: stock_state
)
