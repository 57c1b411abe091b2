SELECT revendeur_id, date_trunc('month', commande_date)::DATE AS month_start,
       sum(quantity * unit_price) AS revenue, sum(quantity * cout_unitaire) AS catalogue_value,
       (revenue - catalogue_value)::DOUBLE / nullif(catalogue_value, 0)::DOUBLE AS gap_rate,
       count(*) FILTER (unit_price < cout_unitaire) AS lines_below
FROM order_feed JOIN src_produit USING (product_id) SEMI JOIN src_revendeur USING (revendeur_id)
WHERE commande_date IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0
GROUP BY revendeur_id, month_start
