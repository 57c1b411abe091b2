SELECT 'Produits' AS table_name, count(*) AS row_count FROM wh_produits
UNION ALL SELECT 'Productions', count(*) FROM wh_productions
UNION ALL SELECT 'Commandes', count(*) FROM wh_commandes
UNION ALL SELECT 'LignesCommande', count(*) FROM wh_lignes
UNION ALL SELECT 'MouvementsStock', count(*) FROM wh_mouvements
