WITH counted AS (
    SELECT 'wh_produits' AS table_name, [
        ('nom_produit', 'not_null', count(*) - count(nom_produit)),
        ('nom_produit', 'max_length', count(*) FILTER (length(nom_produit) > 255))] AS rules
    FROM wh_produits
    UNION ALL
    SELECT 'wh_productions', [
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('quantite_produite', 'not_null', count(*) - count(quantite_produite)),
        ('date_production', 'not_null', count(*) - count(date_production)),
        ('quantite_produite', 'int_range',
         count(*) FILTER (quantite_produite NOT BETWEEN -2147483648 AND 2147483647))]
    FROM wh_productions
    UNION ALL
    SELECT 'wh_commandes', [
        ('numero_commande', 'not_null', count(*) - count(numero_commande)),
        ('date_commande', 'not_null', count(*) - count(date_commande)),
        ('revendeur_id', 'not_null', count(*) - count(revendeur_id)),
        ('numero_commande', 'max_length', count(*) FILTER (length(numero_commande) > 255))]
    FROM wh_commandes
    UNION ALL
    SELECT 'wh_lignes', [
        ('commande_id', 'not_null', count(*) - count(commande_id)),
        ('produit_id', 'not_null', count(*) - count(produit_id)),
        ('quantite', 'not_null', count(*) - count(quantite)),
        ('quantite', 'int_range', count(*) FILTER (quantite NOT BETWEEN -2147483648 AND 2147483647))]
    FROM wh_lignes
    UNION ALL
    SELECT 'wh_mouvements', [
        ('reference', 'max_length', count(*) FILTER (length(reference) > 255)),
        ('type_mouvement', 'allowed_values', count(*) FILTER (type_mouvement NOT IN ('ENTREE', 'SORTIE'))),
        ('quantite', 'int_range', count(*) FILTER (quantite NOT BETWEEN -2147483648 AND 2147483647))]
    FROM wh_mouvements
)
SELECT table_name, finding[1] AS column_name, finding[2] AS rule_name, finding[3] AS violations
FROM (SELECT table_name, unnest(rules) AS finding FROM counted)
