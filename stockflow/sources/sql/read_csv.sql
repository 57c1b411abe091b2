WITH
-- include: csv_records
,
-- include: cell_values
SELECT file_id, record_no, numero_commande, d.strict_time AS commande_date,
       v.strict_integer AS revendeur_id, g.strict_integer AS region_id, p.strict_integer AS product_id,
       q.strict_integer AS quantity, u.strict_money AS unit_price,
       nullif(concat_ws(',',
           if(d.text IS NOT NULL AND d.strict_time IS NULL, 'commande_date', NULL),
           if(v.text IS NOT NULL AND v.strict_integer IS NULL, 'revendeur_id', NULL),
           if(g.text IS NOT NULL AND g.strict_integer IS NULL, 'region_id', NULL),
           if(p.text IS NOT NULL AND p.strict_integer IS NULL, 'product_id', NULL),
           if(q.text IS NOT NULL AND q.strict_integer IS NULL, 'quantity', NULL),
           if(u.text IS NOT NULL AND u.strict_money IS NULL, 'unit_price', NULL)), '') AS bad_columns
FROM csv_texts t
LEFT JOIN cell_values d ON d.text = t.commande_date
LEFT JOIN cell_values v ON v.text = t.revendeur_id
LEFT JOIN cell_values g ON g.text = t.region_id
LEFT JOIN cell_values p ON p.text = t.product_id
LEFT JOIN cell_values q ON q.text = t.quantity
LEFT JOIN cell_values u ON u.text = t.unit_price
