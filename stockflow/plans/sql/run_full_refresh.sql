WITH
-- include: csv_records
,
-- include: cell_values
SELECT row_number() OVER (ORDER BY file_id, record_no) AS ligne_id,
       dense_rank() OVER (ORDER BY numero_commande, d.text, coalesce(v.lenient_integer, 0)) AS commande_id,
       numero_commande, d.strict_time AS date_commande, coalesce(v.lenient_integer, 0) AS revendeur_id,
       p.lenient_integer AS produit_id, coalesce(q.lenient_integer, 0) AS quantite,
       coalesce(u.lenient_money, 0)::DECIMAL(10,2) AS prix_unitaire_vente
FROM csv_texts t
JOIN cell_values d ON d.text = t.commande_date
LEFT JOIN cell_values v ON v.text = t.revendeur_id
LEFT JOIN cell_values p ON p.text = t.product_id
LEFT JOIN cell_values q ON q.text = t.quantity
LEFT JOIN cell_values u ON u.text = t.unit_price
WHERE numero_commande IS NOT NULL AND d.strict_time IS NOT NULL
