WITH made AS (
    SELECT product_id AS produit_id, count(*) AS lots, sum(quantite_produite) AS a FROM wh_productions GROUP BY ALL
), sold AS (
    SELECT produit_id, count(*) AS lines, sum(quantite) AS b FROM wh_lignes GROUP BY ALL
)
SELECT produit_id, nom_produit,
       (coalesce(a, 0) * coalesce(lines, 1))::DECIMAL(38,0) AS quantite_produite,
       (coalesce(b, 0) * coalesce(lots, 1))::DECIMAL(38,0) AS quantite_vendue,
       quantite_produite - quantite_vendue AS stock_disponible,
       (coalesce(a, 0) - coalesce(b, 0))::BIGINT AS true_stock
FROM wh_produits LEFT JOIN made USING (produit_id) LEFT JOIN sold USING (produit_id)
