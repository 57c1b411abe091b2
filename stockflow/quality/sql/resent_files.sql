WITH files AS (
    SELECT source_file, count(*) AS line_count, min(feed_pos) AS first_pos,
           list_sort(list([numero_commande, commande_date::VARCHAR, revendeur_id::VARCHAR, region_id::VARCHAR,
                           product_id::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR])) AS content
    FROM order_feed GROUP BY source_file
)
SELECT source_file, first_value(source_file) OVER (PARTITION BY content ORDER BY first_pos) AS original_file,
       line_count
FROM files
QUALIFY source_file != original_file
