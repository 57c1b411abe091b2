SELECT produit_id, product_name AS nom_produit,
       coalesce(sum(quantite) FILTER (event_type = 'reception'), 0)::BIGINT AS total_recu,
       coalesce(sum(quantite) FILTER (event_type = 'commande'), 0)::BIGINT AS total_sorti,
       total_recu - total_sorti AS stock_actuel
FROM (
-- include: stock_events
) JOIN src_produit ON product_id = produit_id
GROUP BY produit_id, product_name
