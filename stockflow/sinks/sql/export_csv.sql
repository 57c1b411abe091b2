WITH fields AS (
    SELECT row_number() OVER (ORDER BY c.date_commande NULLS FIRST, l.ligne_id) AS record_no,
           [l.ligne_id::VARCHAR, c.numero_commande, strftime(c.date_commande, '%Y-%m-%d %H:%M:%S'),
            p.nom_produit, l.quantite::VARCHAR, l.prix_unitaire_vente::VARCHAR] AS texts
    FROM wh_lignes l
    LEFT JOIN wh_commandes c USING (commande_id)
    LEFT JOIN wh_produits p USING (produit_id)
)
SELECT record_no,
       array_to_string(list_transform(texts, lambda t:
           if(regexp_matches(t, '[,"\r\n]'), '"' || replace(t, '"', '""') || '"', coalesce(t, ''))), ',')
           AS record_text
FROM fields
