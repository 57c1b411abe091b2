SELECT *, count(*) OVER same_line - 1 AS dropped_rows
FROM order_feed
WINDOW same_line AS (PARTITION BY numero_commande, commande_date, revendeur_id, product_id)
QUALIFY feed_pos = min(feed_pos) OVER same_line
