WITH terms AS (
    SELECT 'wh_produits' AS table_name, unnest(['produit_id', 'nom_produit', 'prix_unitaire']) AS column_name,
           unnest([produit_id, length(nom_produit), prix_unitaire]) AS term
    FROM wh_produits
    UNION ALL
    SELECT 'wh_productions', unnest(['production_id', 'product_id', 'quantite_produite', 'date_production']),
           unnest([production_id, product_id, quantite_produite, date_production - DATE '1970-01-01'])
    FROM wh_productions
    UNION ALL
    SELECT 'wh_commandes', unnest(['commande_id', 'numero_commande', 'date_commande', 'revendeur_id']),
           unnest([commande_id, length(numero_commande), date_commande::DATE - DATE '1970-01-01', revendeur_id])
    FROM wh_commandes
    UNION ALL
    SELECT 'wh_lignes', unnest(['ligne_id', 'commande_id', 'produit_id', 'quantite', 'prix_unitaire_vente']),
           unnest([ligne_id, commande_id, produit_id, quantite, prix_unitaire_vente])
    FROM wh_lignes
    UNION ALL
    SELECT 'wh_mouvements',
           unnest(['mouvement_id', 'produit_id', 'type_mouvement', 'quantite', 'date_mouvement', 'reference',
                   'commande_id']),
           unnest([mouvement_id, produit_id, length(type_mouvement), quantite,
                   date_mouvement::DATE - DATE '1970-01-01', length(reference), commande_id])
    FROM wh_mouvements
)
SELECT c.table_name, c.column_name, count(t.table_name) AS row_count, count(term) AS filled_count,
       coalesce(sum(term), 0)::DECIMAL(38,2) AS control_total
FROM information_schema.columns c
LEFT JOIN terms t ON t.table_name = c.table_name AND t.column_name = c.column_name
WHERE starts_with(c.table_name, 'wh_') AND c.table_name NOT IN ('wh_regions', 'wh_revendeurs')
GROUP BY ALL
