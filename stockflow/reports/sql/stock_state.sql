SELECT *, quantite_produite - quantite_vendue AS stock_disponible
FROM (
    SELECT produit_id, nom_produit,
           (SELECT coalesce(sum(quantite_produite), 0)::BIGINT FROM wh_productions
            WHERE product_id = p.produit_id) AS quantite_produite,
           (SELECT coalesce(sum(quantite), 0)::BIGINT FROM wh_lignes
            WHERE produit_id = p.produit_id) AS quantite_vendue
    FROM wh_produits p
)
