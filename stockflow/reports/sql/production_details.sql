SELECT production_id, product_id, nom_produit, quantite_produite, date_production AS date
FROM wh_productions LEFT JOIN wh_produits ON product_id = produit_id
