WITH copied (table_name, cells) AS (
    SELECT 'region', [region_id::VARCHAR, region_name] FROM src_region
    UNION ALL SELECT 'revendeur', [revendeur_id::VARCHAR, revendeur_name, region_id::VARCHAR] FROM src_revendeur
    UNION ALL SELECT 'produit', [product_id::VARCHAR, product_name, cout_unitaire::VARCHAR] FROM src_produit
    UNION ALL
    SELECT 'production', [production_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, date_production::VARCHAR]
    FROM src_production
    UNION ALL
    SELECT 'csv_data', [numero_commande, commande_date::VARCHAR, revendeur_id::VARCHAR, region_id::VARCHAR,
                        product_id::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR]
    FROM order_feed
)
SELECT table_name, count(cells) AS row_count, count(DISTINCT cells) AS distinct_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT unnest(['region', 'revendeur', 'produit', 'production', 'csv_data']) AS table_name)
LEFT JOIN copied USING (table_name)
GROUP BY ALL
