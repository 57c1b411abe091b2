SELECT * FROM wh_mouvements WHERE date_mouvement >= TIMESTAMP '2024-07-01'
UNION ALL
SELECT max(mouvement_id), produit_id, if(sum(quantite) > 0, 'ENTREE', 'SORTIE'), sum(quantite)::BIGINT,
       TIMESTAMP '2024-07-01', 'OUVERTURE', NULL
FROM wh_mouvements
WHERE date_mouvement < TIMESTAMP '2024-07-01'
GROUP BY produit_id HAVING sum(quantite) != 0
