SELECT nom_produit, stock_disponible
FROM (
-- include: stock_state
)
