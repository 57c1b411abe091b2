WITH records (table_name, record) AS (
    SELECT 'src_region', to_json(t) FROM src_region t
    UNION ALL SELECT 'src_revendeur', to_json(t) FROM src_revendeur t
    UNION ALL SELECT 'src_produit', to_json(t) FROM src_produit t
    UNION ALL SELECT 'src_production', to_json(t) FROM src_production t
    UNION ALL SELECT 'order_feed', to_json(t) FROM order_feed t
    UNION ALL SELECT 'wh_produits', to_json(t) FROM wh_produits t
    UNION ALL SELECT 'wh_productions', to_json(t) FROM wh_productions t
    UNION ALL SELECT 'wh_commandes', to_json(t) FROM wh_commandes t
    UNION ALL SELECT 'wh_lignes', to_json(t) FROM wh_lignes t
    UNION ALL SELECT 'wh_mouvements', to_json(t) FROM wh_mouvements t
)
SELECT table_name, ordinal_position AS column_no, column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(c.data_type) END AS data_type,
       count(record) AS row_count, count(record) - count(record ->> column_name) AS null_count,
       count(DISTINCT record ->> column_name) AS distinct_count
FROM information_schema.columns c LEFT JOIN records USING (table_name)
WHERE regexp_matches(table_name, '^(src_|wh_|order_feed$)') AND table_name NOT IN ('wh_regions', 'wh_revendeurs')
GROUP BY table_name, ordinal_position, column_name, c.data_type
