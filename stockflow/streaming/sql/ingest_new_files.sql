-- The ids are those of a single batch; other batch boundaries may give other ids.
WITH sound AS (
    SELECT *, commande_date::DATE AS order_day
    FROM (SELECT *, min(feed_pos) OVER (PARTITION BY source_file) AS file_pos FROM order_feed)
    SEMI JOIN src_revendeur USING (revendeur_id)
    SEMI JOIN src_produit USING (product_id)
    WHERE numero_commande IS NOT NULL AND commande_date IS NOT NULL AND quantity IS NOT NULL
), loaded AS (
    SELECT * FROM sound QUALIFY file_pos = min(file_pos) OVER (PARTITION BY numero_commande, order_day)
)
SELECT numero_commande, order_day, row_number() OVER (ORDER BY min(feed_pos)) AS commande_id, source_file,
       arg_min(commande_date, feed_pos) AS date_commande, arg_min(revendeur_id, feed_pos) AS revendeur_id,
       count(*) AS line_count, -sum(abs(quantity))::BIGINT AS total_sorties
FROM loaded
GROUP BY numero_commande, order_day, source_file
