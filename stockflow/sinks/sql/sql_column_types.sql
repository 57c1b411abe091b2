WITH texts (table_name, column_name, text) AS (
    SELECT 'src_region', 'region_name', region_name FROM src_region
    UNION ALL SELECT 'src_revendeur', 'revendeur_name', revendeur_name FROM src_revendeur
    UNION ALL SELECT 'src_produit', 'product_name', product_name FROM src_produit
    UNION ALL SELECT 'order_feed', 'source_file', source_file FROM order_feed
    UNION ALL SELECT 'order_feed', 'numero_commande', numero_commande FROM order_feed
), measured AS (
    SELECT table_name, column_name, data_type,
           if(data_type = 'VARCHAR', coalesce(max(length(text)), 0), NULL)::INT AS longest,
           if(data_type = 'VARCHAR', count(*) FILTER (length(text) > 500), NULL) AS too_long
    FROM information_schema.columns LEFT JOIN texts USING (table_name, column_name)
    WHERE starts_with(table_name, 'src_') OR table_name = 'order_feed'
    GROUP BY table_name, column_name, data_type
)
SELECT table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'VARCHAR(' || least(greatest(longest, 50), 500) || ')'
            WHEN 'TIMESTAMP' THEN 'DATETIME' ELSE data_type END AS sql_type,
       longest, too_long
FROM measured
