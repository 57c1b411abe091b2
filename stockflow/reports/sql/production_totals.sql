SELECT produit_id, nom_produit, sum(quantite_produite)::BIGINT AS total_stock_produit
FROM wh_produits JOIN wh_productions ON product_id = produit_id
GROUP BY ALL
