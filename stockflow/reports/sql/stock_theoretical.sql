SELECT produit_id, nom_produit, quantite_produite AS total_produit, quantite_vendue AS total_commande,
       stock_disponible AS stock_theorique
FROM (
-- include: stock_state
)
