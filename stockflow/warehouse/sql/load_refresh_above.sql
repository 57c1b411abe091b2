WITH kept AS (SELECT * FROM wh_produits WHERE produit_id <= 3)
SELECT *, 'stored' AS origin FROM kept
UNION ALL
SELECT *, 'new' FROM src_produit ANTI JOIN kept ON product_id = produit_id
