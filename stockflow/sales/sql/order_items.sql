-- Each product of each order once. An order is a number on a calendar day.
order_items AS (
    SELECT DISTINCT commande_date::DATE || numero_commande AS order_key, product_id
    FROM order_feed
    WHERE numero_commande IS NOT NULL AND commande_date IS NOT NULL AND product_id IS NOT NULL
)
