SELECT coalesce(s.product_id, w.produit_id) AS produit_id,
       if(s.product_id IS NULL, w.nom_produit, s.product_name) AS nom_produit,
       if(s.product_id IS NULL, w.prix_unitaire, s.cout_unitaire) AS prix_unitaire,
       CASE WHEN w.produit_id IS NULL THEN 'inserted' WHEN s.product_id IS NULL THEN 'kept'
            WHEN w.nom_produit = s.product_name AND w.prix_unitaire = s.cout_unitaire THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       if(outcome = 'updated', w.nom_produit, NULL) AS old_nom,
       if(outcome = 'updated', w.prix_unitaire, NULL) AS old_prix
FROM wh_produits w FULL JOIN src_produit s ON s.product_id = w.produit_id
