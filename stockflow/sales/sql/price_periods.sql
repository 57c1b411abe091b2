WITH changes AS (
    SELECT *, unit_price IS DISTINCT FROM lag(unit_price) OVER (
                  PARTITION BY revendeur_id, product_id ORDER BY commande_date, feed_pos) AS changed
    FROM order_feed
    WHERE revendeur_id IS NOT NULL AND product_id IS NOT NULL
      AND commande_date IS NOT NULL AND unit_price IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
                  PARTITION BY revendeur_id, product_id ORDER BY commande_date, feed_pos) AS period_no
    FROM changes
)
SELECT revendeur_id, product_id, period_no, unit_price, min(commande_date) AS valid_from,
       lead(min(commande_date)) OVER (PARTITION BY revendeur_id, product_id ORDER BY period_no) AS valid_to,
       count(*) AS line_count
FROM numbered
GROUP BY revendeur_id, product_id, period_no, unit_price
