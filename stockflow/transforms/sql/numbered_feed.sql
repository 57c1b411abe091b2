-- The feed with line ids by arrival, and ids by first appearance for each number and day.
numbered_feed AS (
    SELECT *, row_number() OVER (ORDER BY feed_pos) AS ligne_id,
           if(first_pos IS NULL, NULL, dense_rank() OVER (ORDER BY first_pos NULLS LAST)) AS commande_id
    FROM (
        SELECT *, if(numero_commande IS NULL OR commande_date IS NULL, NULL,
                     min(feed_pos) OVER (PARTITION BY numero_commande, commande_date::DATE)) AS first_pos
        FROM order_feed
    )
)
